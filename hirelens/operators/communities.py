"""Skill groups learned from which skills ads ask for together.

A division of the skills has a high modularity if its groups hold more of the graph's
weight than their members' totals alone would give.  Groups that gain most from each other
are merged side by side, then single skills move to better groups, until neither
raises the modularity.  Every step is a join and a sum over the graph's edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.graph import _undirected, cooccurrence_counts, skill_clusters
from hirelens.session import fresh_dir

# Steps that gain less than this are left.
LEAST_GAIN = 1e-7


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Size estimates then start from the files.  A checkpoint keeps its plan's estimate, which joins
    multiply, so that planning would take longer with every step of a long loop.
    """
    path = fresh_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class _Graph:
    """Edges ``(src, dst, w)`` both ways round, each node's total ``k``, and the weight ``m`` of all edges."""

    def __init__(self, links: DataFrame):
        self.edges = _written(_undirected(cooccurrence_counts(links)).select("src", "dst", F.col("ads").cast("double").alias("w")))
        self.nodes = _written(self.edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k")))
        self.m = (self.nodes.agg(F.sum("k")).first()[0] or 0.0) / 2
        self.round = 0

    def alone(self) -> DataFrame:
        return self.nodes.select("node", "k", F.col("node").alias("group"))

    def totals(self, groups: DataFrame) -> DataFrame:
        return groups.groupBy("group").agg(F.sum("k").alias("total"))

    def modularity(self, groups: DataFrame) -> float:
        own = groups.select("node", "group")
        ends = self.edges.join(own.toDF("src", "a"), "src").join(own.toDF("dst", "b"), "dst")
        inside = ends.agg(F.sum(F.when(F.col("a") == F.col("b"), F.col("w")))).first()[0] or 0.0
        squares = self.totals(groups).agg(F.sum(F.pow(F.col("total") / (2 * self.m), 2))).first()[0] or 0.0
        return inside / (2 * self.m) - squares

    def merges(self, groups: DataFrame) -> DataFrame:
        """``(a, b, gain)`` for all pairs of groups that gain from being merged."""
        own, totals = groups.select("node", "group"), self.totals(groups)
        between = self.edges.join(own.toDF("src", "a"), "src").join(own.toDF("dst", "b"), "dst").where("a < b").groupBy("a", "b").agg(F.sum("w").alias("w"))
        paired = between.join(totals.toDF("a", "ka"), "a").join(totals.toDF("b", "kb"), "b")
        gain = F.col("w") / self.m - F.col("ka") * F.col("kb") / (2 * self.m**2)
        return _written(paired.select("a", "b", gain.alias("gain")).where(F.col("gain") > LEAST_GAIN))

    def moves(self, groups: DataFrame) -> DataFrame:
        """``(node, a, b, gain)``: each node that gains from leaving group ``a``, with its best other group ``b``."""
        own = groups.select("node", "group")
        near = self.edges.join(own.toDF("dst", "b"), "dst").groupBy(F.col("src").alias("node"), "b").agg(F.sum("w").alias("w"))
        placed = near.join(groups.select("node", "k", F.col("group").alias("a")), "node")
        kept = placed.where("a = b").select("node", F.col("w").alias("w_own"))
        self.round += 1
        # The round keeps a new group's name apart from those of earlier ones.
        fresh = groups.select("node", "k", F.col("group").alias("a"), F.concat(F.lit(f"new {self.round} "), "node").alias("b"), F.lit(0.0).alias("w"))
        others = placed.where("a <> b").select("node", "k", "a", "b", "w").unionByName(fresh).join(kept, "node", "left")
        totals = self.totals(groups)
        sized = others.join(totals.toDF("a", "ka"), "a").join(totals.toDF("b", "kb"), "b", "left").fillna(0.0, ["kb", "w_own"])
        gain = (F.col("w") - F.col("w_own")) / self.m - F.col("k") * (F.col("kb") - F.col("ka") + F.col("k")) / (2 * self.m**2)
        best = sized.withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN).groupBy("node", "a").agg(F.max(F.struct("gain", "b")).alias("best"))
        return _written(best.select("node", "a", "best.b", "best.gain"))


def _dominant(steps: DataFrame, a: str, b: str) -> DataFrame:
    """The steps that gain more than any other step at either of their two groups, so that their gains add up."""
    rank: Column = F.struct("gain", *(c for c in steps.columns if c != "gain"))
    ranked = steps.withColumn("rank", rank)
    best = ranked.select(F.explode(F.array(a, b)).alias("group"), "rank").groupBy("group").agg(F.max("rank").alias("best"))
    for end in (a, b):
        ranked = ranked.join(best.select(F.col("group").alias(end), F.col("best").alias(f"best_{end}")), end)
    return ranked.where((F.col("rank") == F.col(f"best_{a}")) & (F.col("rank") == F.col(f"best_{b}"))).select(steps.columns)


def _drawn(merges: DataFrame, turn: int) -> DataFrame:
    """``(group, into)``: about half of the groups, each drawn to the group from which it gains most, if that one stays."""
    ends = lambda group, into: merges.select(F.col(group).alias("group"), F.struct("gain", F.col(into).alias("into")).alias("best"))
    best = ends("a", "b").unionByName(ends("b", "a")).groupBy("group").agg(F.max("best")["into"].alias("into"))
    stays = lambda group: F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(2)) == 0
    return best.where(~stays(F.col("group")) & stays(F.col("into")))


def _regroup(groups: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``groups`` with the ``into`` of ``changes`` as new group."""
    return _written(groups.join(changes.select(key, "into"), key, "left").select("node", "k", F.coalesce("into", "group").alias("group")))


def _improve(graph: _Graph, groups: DataFrame) -> tuple[DataFrame, float]:
    """Merge and move until neither raises the modularity by more than ``LEAST_GAIN``.

    Each turn takes many steps at once.  Where they spoil each other's gains, only
    those go that can't.
    """
    value, turn = graph.modularity(groups), 0

    def step(many: DataFrame, apart: DataFrame, key: str) -> tuple[DataFrame, float]:
        together = _regroup(groups, many, key)
        reached = graph.modularity(together)
        if reached > value + LEAST_GAIN:
            return together, reached
        together = _regroup(groups, apart, key)
        return together, graph.modularity(together)

    while True:
        if not (merges := graph.merges(groups)).isEmpty():
            apart = _dominant(merges, "a", "b").select(F.col("b").alias("group"), F.col("a").alias("into"))
            groups, value = step(_drawn(merges, turn), apart, "group")
        elif not (moves := graph.moves(groups)).isEmpty():
            some = moves.where(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
            groups, value = step(some.withColumnRenamed("b", "into"), _dominant(moves, "a", "b").withColumnRenamed("b", "into"), "node")
        else:
            return groups, value
        turn += 1


def skill_communities(links: DataFrame) -> tuple[DataFrame, float]:
    """``(skill_name, skill_group, group_size)`` for every skill that an ad names with another, and the modularity.

    ``skill_group`` is the group's smallest name.  No move of a skill and no merge of two
    groups raises the modularity further, and it is at least that of ``skill_clusters``.
    """
    graph = _Graph(links)
    if not graph.m:
        return graph.nodes.select(F.col("node").alias("skill_name"), F.col("node").alias("skill_group"), F.lit(1).cast("bigint").alias("group_size")), 0.0
    groups, value = _improve(graph, graph.alone())
    clusters = skill_clusters(links).select(F.col("skill_name").alias("node"), F.col("cluster").alias("into"))
    clustered = _regroup(graph.alone(), clusters, "node")
    if graph.modularity(clustered) > value:
        groups, value = _improve(graph, clustered)
    named = groups.groupBy("group").agg(F.min("node").alias("skill_group"), F.count(F.lit(1)).alias("group_size"))
    return groups.join(named, "group").select(F.col("node").alias("skill_name"), "skill_group", "group_size"), value
