"""SimHash near-duplicates through an inverted index of positional bytes.

Fingerprints of 64 bits that differ in few bits agree in most of their eight
bytes.  The index lists fingerprints under the bytes at sets of positions;
pairs from one list are tallied by shared bytes, kept at the guaranteed minimum
and verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelens.llm.rows import map_rows
from hirelens.operators.graph import connected_components
from hirelens.session import reliable_checkpoint

BYTES = 8
CHUNK = 1 << 16
PAIRED_LIST = 256


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A text shorter than
    a shingle is one shingle.  A bit is set if it is set in over half the hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in spans), "<u8", n)
    ones = sum(np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, n, CHUNK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and its 64-bit ``fp`` (as a signed bigint) for every whole text; a null text counts as empty."""

    def start():
        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                value = fingerprint(text or "", shingle, seed)
                yield doc_id, value - (1 << 64) if value >> 63 else value

        return run

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, fp bigint", start)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def position_masks(shared: int) -> list[int]:
    """Bit masks of byte positions: fingerprints sharing ``shared`` of their bytes share all bytes of one mask."""
    return [_signed(sum(0xFF << 8 * i for i in chosen)) for chosen in combinations(range(BYTES), shared)]


def link_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(src, dst)`` that join all fingerprints within ``max_bits`` of each other into one component.

    Lists of up to ``PAIRED_LIST`` fingerprints are paired and verified.  Longer
    ones, from large groups of near copies, are linked through midpoints instead:
    two fingerprints lie within ``max_bits`` exactly if some value lies within half
    of that from both, so each is listed under all such values and linked to the
    smallest one there.  That grows with the list, not with its square.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}")
    shared = BYTES - max_bits
    masks = F.array(*map(F.lit, position_masks(shared)))
    listed = distinct.select("fp", F.explode(masks).alias("mask")).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    size = listed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    short, long = size.where(F.col("size") <= PAIRED_LIST).drop("size"), size.where(F.col("size") > PAIRED_LIST).drop("size")

    members = listed.join(short, ["mask", "key"])
    other = members.select("mask", "key", F.col("fp").alias("dst"))
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    same_bytes = sum(F.when(differ.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0) for i in range(BYTES))
    pairs = (
        members.withColumnRenamed("fp", "src")
        .join(other, ["mask", "key"])
        .where((F.col("src") < F.col("dst")) & (same_bytes >= shared) & (F.bit_count(differ) <= max_bits))
        .select("src", "dst")
    )
    crowded = listed.join(long, ["mask", "key"]).select("fp").distinct()
    return pairs.union(_midpoint_links(crowded, max_bits)).distinct()


def _midpoint_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(8 * BYTES), n)]
    listed = F.split(F.lit(",".join(map(str, flips))), ",").cast("array<bigint>")
    points = crowded.select("fp", F.explode(listed).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), (F.bit_count("flip") <= near).alias("near")
    )
    hubs = points.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("src"), F.count("*").alias("n"))
    return points.join(hubs.where("n > 1 and src is not null"), "point").where("src <> fp").select("src", F.col("fp").alias("dst"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, its ``fp`` and ``component_id``, the smallest id reachable over links.

    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows stay; an empty table gives an empty result.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle, seed))
    distinct = reliable_checkpoint(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    # Linked by their first documents, so that a component's label is the answer.
    links = link_fingerprints(distinct.select("fp"), max_bits)
    for end in ("src", "dst"):
        links = links.join(distinct.select(F.col("fp").alias(end), F.col("first_id").alias(f"{end}_id")), end)
    groups = connected_components(links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select("fp", F.coalesce("label", "first_id").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")
