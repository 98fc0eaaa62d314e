"""Benchmark decontamination: where documents contain passages of benchmark items.

An item's words are cut into windows; a document is searched for exact
occurrences of each.  The search is a prefix-filtered set join over word
shingles: shingles are ordered by how rare they are in all documents, a
document's window and an item's window meet only on their rarest shingle, at
the same position in windows of the same length, and are then verified
shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.rows import by_document
from hirelens.llm.words import words
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

SHINGLE = 3


def _shingles(own: Column, size: int) -> Column:
    """All runs of ``size`` words as structs ``w0, w1, ...``, positions from 0; the last ones are padded with nulls."""
    return F.arrays_zip(*(F.slice(own, i + 1, F.greatest(F.size(own) - i, F.lit(0))).alias(f"w{i}") for i in range(size)))


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows of ``items`` (``item_id``, ``text``): ``item_id``, ``own`` (the words).

    A window is ``window`` consecutive words; an item with fewer, but not none, is one window.
    """
    own = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return own.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("own")).distinct()


def find_windows(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences ``(doc_id, start, n, own)`` of the windows in all documents, and each document's number of words.

    Only shingles that some window has leave the scan of the texts, so the
    shuffles grow with the shared passages rather than with the corpus.
    """
    shape = F.size("own").alias("n")
    windows = reliable_checkpoint(windows.select("own", shape).distinct())
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())
    sizes = sorted({min(SHINGLE, n) for n in lengths}) or [1]
    tokenized = docs.select("doc_id", words(F.col("text")).alias("own")).withColumn("n_words", F.size("own"))

    found = None
    for size in sizes:
        parts = windows.where(F.least(F.col("n"), F.lit(SHINGLE)) == size)
        wanted = (
            parts.select(F.explode(_shingles(F.col("own"), size)).alias("w"))
            .where(F.col(f"w.w{size - 1}").isNotNull())
            .select(*(F.col("w")[f"w{i}"].alias(f"k{i}") for i in range(size)))
            .distinct()
            .withColumn("shingle", F.concat_ws(" ", *(f"k{i}" for i in range(size))))
        )
        if wanted.count() <= BROADCAST_ROW_LIMIT:
            wanted = F.broadcast(wanted)
        placed = tokenized.select("doc_id", "n_words", F.posexplode(_shingles(F.col("own"), size)).alias("pos", "w"))
        placed = placed.select("doc_id", "n_words", "pos", *(F.col("w")[f"w{i}"].alias(f"k{i}") for i in range(size)))
        # The first place of each document stays, found or not, as it brings the number of words.
        kept = placed.join(wanted, [f"k{i}" for i in range(size)], "left").where("shingle is not null or pos = 0")
        kept = kept.select("doc_id", "n_words", "pos", "shingle", F.lit(size).alias("size"))
        found = kept if found is None else found.unionByName(kept)
    found = reliable_checkpoint(found)
    counts = found.where((F.col("pos") == 0) & (F.col("size") == sizes[0])).select("doc_id", "n_words")

    hits = found.where("shingle is not null").select("doc_id", "pos", "shingle", "size")
    rarity = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen"))
    hits = hits.join(F.broadcast(rarity) if lengths and rarity.count() <= BROADCAST_ROW_LIMIT else rarity, "shingle")
    occurrences = None
    for n in lengths:
        size = min(SHINGLE, n)
        places = n - size + 1
        of_item = windows.where(F.col("n") == n).select(
            "own", F.transform(F.sequence(F.lit(1), F.lit(places)), lambda i: F.array_join(F.slice("own", i, size), " ")).alias("shingles")
        )
        # An item window whose shingles don't all occur in the documents can't occur either.
        ranked = (
            of_item.select("own", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
            .join(rarity, "shingle")
            .groupBy("own", "shingles")
            .agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("seen", "shingle", "offset")).alias("rarest"))
            .where(F.col("known") == places)
            .select("own", "shingles", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset"))
        )
        ahead = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(0, places - 1)
        run = F.collect_list(F.struct("seen", "shingle", "pos")).over(ahead)
        blocks = (
            hits.where(F.col("size") == size)
            .select("doc_id", "pos", run.alias("run"))
            # Positional bound: the block's shingles follow each other without a gap.
            .where((F.size("run") == places) & (F.element_at("run", -1)["pos"] == F.col("pos") + places - 1))
            .withColumn("rarest", F.array_min("run"))
            .select(
                "doc_id",
                F.col("pos").alias("start"),
                F.col("run.shingle").alias("found"),
                F.col("rarest.shingle").alias("shingle"),
                (F.col("rarest.pos") - F.col("pos")).cast("int").alias("offset"),
            )
        )
        if ranked.count() <= BROADCAST_ROW_LIMIT:
            ranked = F.broadcast(ranked)
        met = blocks.join(ranked, ["shingle", "offset"]).where(F.col("found") == F.col("shingles")).select("doc_id", "start", F.lit(n).alias("n"), "own")
        occurrences = met if occurrences is None else occurrences.unionByName(met)
    if occurrences is None:
        occurrences = hits.select("doc_id", F.col("pos").alias("start"), F.lit(0).alias("n"), F.array("shingle").alias("own")).limit(0)
    return occurrences, counts


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items`` and the sorted ``items``.

    A null text has no words.  A null item id marks words as hit but names no
    item; items repeated under one id count once.  Repeated documents all stay,
    each with the result of its own text.  Without items, or with empty tables, nothing is hit.
    """
    of_items = reliable_checkpoint(item_windows(items, window))
    return by_document(docs, lambda own: _contamination(own, of_items))


def _contamination(docs: DataFrame, of_items: DataFrame) -> DataFrame:
    occurrences, counts = find_windows(docs, of_items.select("own"))
    occurrences = reliable_checkpoint(occurrences)
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = occurrences.select("doc_id", "start", (F.col("start") + F.col("n")).alias("end")).distinct()
    covered = spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hit = covered.groupBy("doc_id").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    named = occurrences.select("doc_id", "own").distinct().join(of_items.where("item_id is not null"), "own")
    listed = named.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        docs.select("doc_id")
        .join(counts, "doc_id", "left")
        .join(hit, "doc_id", "left")
        .join(listed, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("bigint").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
