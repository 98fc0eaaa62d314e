"""Near-duplicate vectors by cosine, found through spherical caps.

A cap is the set of directions close to one codeword, a random direction.  Caps are wide, so
that each vector lies in about a dozen of them however large the table is.  Vectors
that share a cap are told apart by the signs of their products with random vectors, and those
that may be close enough are compared exactly.

Vectors that crowd around one direction are first gathered into balls so narrow
that all their members link with each other.  A vector is then compared with a
ball at once, and with its members only where the ball lies across the limit, so
a direction that a third of all vectors share doesn't give all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.vectors import lists, matrix
from hirelens.operators.graph import connected_components
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

# Codewords for the square root of the number of vectors, which balances finding caps with comparing signs in them.
WORDS_PER_ROOT = 15
TRIAL_PAIRS = 1000
# Signs of products with random vectors, which tell most far vectors apart before they are compared.
SIGNS = 256
# Vectors with the same two closest codewords from which on a ball is formed.
CROWD = 32
# Angles this close to a limit are settled by comparing the vectors themselves.
MARGIN = 1e-7
# Products or pairs that are held at once, which bounds memory however many codewords or vectors there are.
HELD = 1 << 22


@dataclass
class CapCode:
    """Codewords as rows; a cap holds the vectors whose product with its codeword is at least ``reach``."""

    words: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(cls, width: int, vectors: int, cosine: float, recall: float, seed: int = 11) -> "CapCode":
        """A code whose caps join at least a share of ``recall`` of random pairs that are just ``cosine`` apart."""
        rng = np.random.default_rng(seed)
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
        code = cls(unit(rng.standard_normal((max(8, math.ceil(WORDS_PER_ROOT * math.sqrt(vectors))), width))).astype(np.float32))
        first = unit(rng.standard_normal((TRIAL_PAIRS, width)))
        other = rng.standard_normal(first.shape)
        second = cosine * first + math.sqrt(1 - cosine**2) * unit(other - (other * first).sum(1)[:, None] * first)
        # A pair shares a cap if some codeword reaches both.
        shared = [np.minimum(a, b).max(1) for (_, a), (_, b) in zip(code.products(first), code.products(second))]
        code.reach = float(np.quantile(np.concatenate(shared), 1 - recall, method="lower"))
        return code

    def products(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The products of some rows after others with all codewords, and the first row's number."""
        step = max(1, HELD // len(self.words))
        for at in range(0, len(x), step):
            yield at, x[at : at + step].astype(np.float32) @ self.words.T

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every cap of every row, as row numbers and caps in rising order, and the two codewords closest to each row.

        The closest codeword counts as a cap even where it is out of reach.
        """
        row, cap, closest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for at, near in self.products(x):
            every, first = np.arange(len(near)), near.argmax(1)
            most = near[every, first]
            near[every, first] = -2
            closest.append(np.column_stack([first, near.argmax(1)]))
            near[every, first] = np.maximum(most, self.reach + 1)
            own, word = np.nonzero(near >= self.reach)
            row.append(own + at)
            cap.append(word)
        return np.concatenate(row), np.concatenate(cap), np.concatenate(closest)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _decoded(vectors: DataFrame, width: int, code: CapCode) -> DataFrame:
    """``vec_id``, the vector ``v`` at a harmless scale, its ``length``, its two closest codewords, caps and signs; vectors without a direction are left out."""
    planes = np.random.default_rng(5).standard_normal((width, SIGNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            most = np.abs(x).max(1, initial=0)
            usable = np.isfinite(most) & (most > 0)
            # A power of two keeps every digit; squares then neither overflow nor vanish.
            v = np.ldexp(x[usable], -np.frexp(most[usable])[1][:, None])
            length = np.linalg.norm(v, axis=1)
            x = v / length[:, None]
            entry = batch.column(1).type.value_type
            row, cap, closest = code.decode(x)
            ends = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
            signs = np.packbits(x @ planes > 0, axis=1).view(np.int64)
            caps = pa.ListArray.from_arrays(ends, cap.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), lists(v.astype(entry.to_pandas_dtype())), pa.array(length), lists(closest), caps, lists(signs)], ["vec_id", "v", "length", "closest", "caps", "signs"])

    id_type, list_type = (f.dataType.simpleString() for f in vectors.schema)
    return vectors.mapInArrow(run, f"vec_id {id_type}, v {list_type}, length double, closest array<bigint>, caps array<int>, signs array<bigint>")


def _most_signs(angle: float) -> float:
    """Six standard deviations above the number of signs in which vectors at ``angle`` differ."""
    share = angle / math.pi
    return SIGNS * share + 6 * math.sqrt(SIGNS * share * (1 - share))


def _few(df: DataFrame) -> DataFrame:
    """``df``, which is stored, broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def _crowded(coded: DataFrame, half_angle: float, width: int, code: CapCode) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, c, key)`` for vectors within ``half_angle`` of a crowd's mean direction, each with the closest one, and ``(key, center, signs)``."""
    crowds = _few(reliable_checkpoint(coded.groupBy("closest").count().where(F.col("count") >= CROWD).select("closest")))
    means = coded.join(crowds, "closest").select("closest", "length", F.posexplode("v").alias("i", "x")).groupBy("closest", "i").agg(F.avg(F.col("x") / F.col("length")).alias("x"))
    mean = F.sort_array(F.collect_list(F.struct("i", "x")))["x"]
    means = means.groupBy("closest").agg(mean.alias("m")).where(dot(F.col("m"), F.col("m")) > 0.25)
    key = (F.col("closest")[0] * len(code.words) + F.col("closest")[1]).alias("vec_id")
    centers = reliable_checkpoint(_decoded(means.select(key, "m"), width, code).withColumnRenamed("vec_id", "key"))
    # Ids and signs meet first, so vectors travel only where there is a crowd.
    sought = _few(centers.select("key", F.col("closest")[0].cast("int").alias("cap"), F.col("signs").alias("other_signs")))
    turned = sum(F.bit_count(F.col("signs")[i].bitwiseXOR(F.col("other_signs")[i])) for i in range(SIGNS // 64))
    near = coded.select("vec_id", "signs", F.explode("caps").alias("cap")).join(sought, "cap").where(turned <= _most_signs(half_angle)).select("vec_id", "key")
    centers = centers.select("key", F.transform("v", lambda x: x / F.col("length")).alias("center"), "signs")
    measured = near.join(coded.select("vec_id", "v", "length"), "vec_id").join(centers, "key").select("vec_id", "key", (dot(F.col("v"), F.col("center")) / F.col("length")).alias("c"))
    chosen = measured.where(F.col("c") >= math.cos(half_angle)).groupBy("vec_id").agg(F.max(F.struct("c", "key")).alias("best"))
    return reliable_checkpoint(chosen.select("vec_id", "best.c", "best.key")), centers


def _meeting(members: DataFrame, balls: DataFrame, limit: float) -> DataFrame:
    """``(ball, other, single)`` for single vectors and balls that share a cap and whose signs allow some link at an angle up to ``limit``."""
    most = _most_signs(limit)
    names = [f"signs_{i}" for i in range(SIGNS // 64)]
    signs = [F.col("signs")[i].alias(name) for i, name in enumerate(names)]
    listed = members.where("size = 1").select("ball", F.explode("caps").alias("cap"), *signs, F.lit(0).alias("slack"))
    # Balls reach further than their centers; the slacks of two balls add up to at least what both radii need.
    share = (F.col("radius") + limit) / math.pi
    slack = F.ceil(SIGNS * share + 6 * F.sqrt(SIGNS * share * (1 - share)) - most).cast("int") + 1
    wide = balls.where("size > 1").select("ball", *signs, slack.alias("slack"))
    crowds = members.where("size > 1").select("ball", F.explode("caps").alias("cap")).distinct().join(wide, "ball")

    def pairs(cap: pa.Table) -> Iterator[pa.RecordBatch]:
        ball = cap["ball"].combine_chunks()
        slack, signs = cap["slack"].to_numpy(), [cap[name].to_numpy().view(np.uint64) for name in names]
        step = max(1, HELD // len(ball))
        for at in range(0, len(ball), step):
            rows = slice(at, at + step)
            turned = sum(np.bitwise_count(part[rows, None] ^ part[at:]).astype(np.int16) for part in signs)
            allowed = slack[rows, None] + slack[at:] if slack.any() else 0
            i, j = np.nonzero(np.triu(turned <= most + allowed, 1))
            i, j = i + at, j + at
            if len(i):
                yield pa.RecordBatch.from_arrays([ball.take(pa.array(i)), ball.take(pa.array(j)), pa.array(slack[i] + slack[j] == 0)], ["ball", "other", "single"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in filter(len, batches):
            caps = batch.column(1).to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(caps)) + 1).tolist(), len(caps)]
            for a, b in zip(starts, starts[1:]):
                # The last cap may go on in the next batch.
                if held and held[-1]["cap"][0].as_py() != caps[a]:
                    yield from pairs(pa.concat_tables(held))
                    held = []
                held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
        if held:
            yield from pairs(pa.concat_tables(held))

    id_type = members.schema["ball"].dataType.simpleString()
    by_cap = listed.unionByName(crowds).repartition("cap").sortWithinPartitions("cap")
    met = by_cap.mapInArrow(run, f"ball {id_type}, other {id_type}, single boolean")
    return met.select(F.least("ball", "other").alias("ball"), F.greatest("ball", "other").alias("other"), "single").distinct()


def _links_with_balls(pairs: DataFrame, members: DataFrame, balls: DataFrame, cosine: float) -> DataFrame:
    """``(ball, other, vec_id, n)``: how many members of ``other`` each member of ``ball`` links with, for pairs either way round."""
    limit = math.acos(cosine)
    single = members.where("size = 1").select("ball", "size", F.lit(0.0).alias("radius"), F.col("v").cast("array<double>").alias("center"), F.col("length").alias("far"))
    targets = balls.where("size > 1").select("ball", "size", "radius", "center", F.lit(1.0).alias("far")).unionByName(single)
    targets = targets.select(F.col("ball").alias("other"), F.col("size").alias("n"), "radius", "center", "far")
    directed = pairs.select("ball", "other").unionByName(pairs.select(F.col("other").alias("ball"), F.col("ball").alias("other")))
    met = directed.join(members.select("ball", "vec_id", "v", "length"), "ball").join(targets, "other").withColumn("c", dot(F.col("v"), F.col("center")) / F.col("length") / F.col("far"))
    angle = F.acos(F.greatest(F.least("c", F.lit(1.0)), F.lit(-1.0)))
    whole = F.when(F.col("n") == 1, F.col("c") >= cosine).otherwise(angle + F.col("radius") <= limit - MARGIN)
    across = (F.col("n") > 1) & ~whole & (angle - F.col("radius") <= limit + MARGIN)
    met = reliable_checkpoint(met.select("ball", "other", "vec_id", "n", "length", whole.alias("whole"), F.when(across, F.col("v")).alias("v")).where(F.col("whole") | F.col("v").isNotNull()))
    inner = members.select(F.col("ball").alias("other"), F.col("v").alias("w"), F.col("length").alias("w_length"))
    compared = met.where("not whole").join(inner, "other").where(dot(F.col("v"), F.col("w")) / F.col("length") / F.col("w_length") >= cosine)
    return met.where("whole").select("ball", "other", "vec_id", "n").unionByName(compared.groupBy("ball", "other", "vec_id").agg(F.count(F.lit(1)).alias("n")))


def link_vectors(embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Per vector the number of others at ``cosine`` or more, and its connected component.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` and
    ``component_id``, the smallest id reachable.  ``recall`` is the share of links
    found among random vectors that are just ``cosine`` apart; closer ones are found
    more surely, and no reported link is below it.  A vector that is null, zero or has null or
    non-finite entries links with nothing; shorter vectors count as filled up with
    zeros.  Rows with one id count once, with the smallest vector; rows without an id are left out.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    width, count = embeddings.agg(F.max(F.size("embedding")), F.count("embedding")).first()
    if not count or width < 1:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    limit = math.acos(cosine)
    code = CapCode.fit(width, count, cosine, recall)
    coded = reliable_checkpoint(_decoded(rows, width, code))
    crowded, centers = _crowded(coded, limit / 2 - MARGIN, width, code)
    balls = crowded.groupBy("key").agg(F.min("vec_id").alias("ball"), F.count(F.lit(1)).alias("size"), F.acos(F.least(F.min("c"), F.lit(1.0))).alias("radius"))
    balls = reliable_checkpoint(balls.join(centers, "key"))
    owners = reliable_checkpoint(crowded.join(balls.select("key", "ball", "size"), "key").select("vec_id", "ball", "size"))
    # A ball goes by its smallest member's id, a vector outside of all balls by its own.
    few = owners.count() <= BROADCAST_ROW_LIMIT
    members = coded.join(F.broadcast(owners) if few else owners, "vec_id", "left").withColumns({"ball": F.coalesce("ball", "vec_id"), "size": F.coalesce("size", F.lit(1))})
    members = members.select("vec_id", "v", "length", "caps", "signs", "ball", "size")
    members = members if few else reliable_checkpoint(members)

    pairs = reliable_checkpoint(_meeting(members, balls, limit))
    ends = lambda name, v: members.select(F.col("ball").alias(name), F.col("v").alias(v), F.col("length").alias(f"{v}_length"))
    close = pairs.where("single").join(ends("ball", "v"), "ball").join(ends("other", "w"), "other").where(dot(F.col("v"), F.col("w")) / F.col("v_length") / F.col("w_length") >= cosine).select("ball", "other")
    near = reliable_checkpoint(close)
    both = near.select("ball", "other", F.col("ball").alias("vec_id"), F.lit(1).alias("n")).unionByName(near.select("ball", "other", F.col("other").alias("vec_id"), F.lit(1).alias("n")))
    links = reliable_checkpoint(both.unionByName(_links_with_balls(pairs.where("not single"), members, balls, cosine)))

    counts = links.groupBy("vec_id").agg(F.sum("n").alias("linked"))
    groups = connected_components(links.select(F.col("ball").alias("src"), F.col("other").alias("dst")).distinct())
    joined = rows.select("vec_id").join(members.select("vec_id", "ball", "size"), "vec_id", "left").join(counts, "vec_id", "left")
    return joined.join(groups, joined["ball"] == groups["node"], "left").select(
        "vec_id", (F.coalesce("size", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).cast("bigint").alias("n_links"), F.coalesce("label", "ball", "vec_id").alias("component_id")
    )
