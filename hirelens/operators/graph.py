"""The skill co-occurrence graph: pair counts, clusters and centrality.

Nodes are skill names; two names are joined by the number of distinct ads
that ask for both.  All iterative algorithms run as Spark joins and
aggregations, cutting lineage with reliable checkpoints in
``spark.checkpoint.dir`` so a lost executor never replays the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import reliable_checkpoint


def ad_skill_sets(links: DataFrame) -> DataFrame:
    """Distinct skill-name sets with the number of ads holding each: ``(skills, ads)``.

    Many ads share one set (templated ads, reposts), so pairs are later
    expanded once per distinct set instead of once per ad.  A set holds at
    most one entry per skill, whatever the number of link rows behind it.
    """
    per_ad = (
        links.where(F.col("job_id").isNotNull())
        .select("job_id", "skill_name")
        .distinct()
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list("skill_name")).alias("skills"))
    )
    return per_ad.where(F.size("skills") >= 2).groupBy("skills").agg(F.count(F.lit(1)).alias("ads"))


def _pairs_of(skills):
    n = F.size(skills)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(skills, i + 1, n - i),
                lambda b: F.struct(F.element_at(skills, i).alias("skill_a"), b.alias("skill_b")),
            ),
        )
    )


def cooccurrence_counts(links: DataFrame) -> DataFrame:
    """``(skill_a, skill_b, ads)`` for every pair found together in at least one ad; a < b."""
    sets = ad_skill_sets(links)
    pairs = sets.select(F.explode(_pairs_of(F.col("skills"))).alias("p"), "ads")
    return pairs.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")).agg(
        F.sum("ads").alias("ads")
    )


def skill_cooccurrence(links: DataFrame, min_ads: int = 5) -> DataFrame:
    """Pairs of distinct skill names found together in at least ``min_ads`` distinct ads."""
    return cooccurrence_counts(links).where(F.col("ads") >= min_ads)


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), "ads").unionByName(
        edges.select(F.col("skill_b").alias("src"), F.col("skill_a").alias("dst"), "ads")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each connected component of ``(src, dst)`` edges.

    Alternates two steps until the edges stop changing: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Components of any diameter end as stars around their smallest node after
    few rounds.  Each round is checkpointed, so lineage stays one round long.
    Edges with a null end are left out.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    edges = reliable_checkpoint(edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    nodes = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    links, before = edges.where("high <> low"), None
    while (now := _edge_summary(links)) != before:
        links, before = reliable_checkpoint(_small_star(_large_star(links))), now
    return nodes.join(links.select(F.col("high").alias("node"), F.col("low").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def _edge_summary(links: DataFrame) -> tuple:
    parts = [F.sum(F.xxhash64("high", "low", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(links.agg(F.count(F.lit(1)), *parts).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def skill_clusters(links: DataFrame, min_ads: int = 20) -> DataFrame:
    """Connected components of the graph of pairs sharing at least ``min_ads`` ads.

    ``cluster`` is the smallest name (code-point order) of the component.
    """
    pairs = skill_cooccurrence(links, min_ads).select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    labels = connected_components(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("skill_name"), F.col("label").alias("cluster"), "cluster_size")


def skill_centrality(
    links: DataFrame, damping: float = 0.85, relative_error: float = 1e-7, check_every: int = 10, max_rounds: int = 1000
) -> DataFrame:
    """PageRank of the weighted co-occurrence graph.

    score(v) = (1 - d)/N + d * sum over neighbours u of score(u) * w(u, v) / W(u),
    iterated as a join of the edge list with the score vector and a sum per
    node.  Every node has a neighbour, so the scores keep summing to 1.

    The map is a contraction with factor d in L1, so after a block of k rounds
    the remaining L1 error is at most d^k / (1 - d^k) times the block's L1
    change.  Iteration stops once that bound is below ``relative_error`` times
    the smallest possible score, (1 - d)/N, which bounds every node's relative error.
    """
    edges = _undirected(cooccurrence_counts(links))
    out_weight = edges.groupBy("src").agg(F.sum("ads").alias("w_out"))
    transitions = reliable_checkpoint(edges.join(out_weight, "src").select("src", "dst", (F.col("ads") / F.col("w_out")).alias("p")))
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("skill_name"), F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / n
    contraction = damping**check_every
    tolerance = relative_error * teleport * (1.0 - contraction) / contraction
    scores = reliable_checkpoint(nodes.select("node", F.lit(1.0 / n).alias("score")))
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"scores still change after {max_rounds} rounds")
        previous = scores
        for _ in range(check_every):
            flow = transitions.join(scores.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("score") * F.col("p")).alias("inflow")
            )
            scores = flow.select("node", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("score"))
        scores = reliable_checkpoint(scores)
        rounds += check_every
        change = (
            scores.join(previous.withColumnRenamed("score", "before"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("d"))
            .first()["d"]
        )
        if change is not None and change <= tolerance:
            break
    return scores.select(F.col("node").alias("skill_name"), "score")
