"""Grouping spelling variants of words through grams of variable length.

Every word is cut into one gram for each of its places.  A gram starts with two letters and grows
as long as it is frequent, so that rare letter pairs stay short and no list of words
with one gram gets long.  One wrong letter can only change the grams that span it.
Two variants therefore share all but a few of their grams, and meet in the lists of
the rarest of them: one more than one letter can affect in either word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.words import lower_ascii
from hirelens.session import reliable_checkpoint

LEAST_LETTERS = 7
SHORTEST_GRAM, LONGEST_GRAM = 2, 6
# Grams in fewer words than this don't grow.
RARE = 64
# At most this many frequent grams are sent to the executors.
FREQUENT_GRAMS = 100_000
HELD_GRAMS = 2_000_000


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case; a null text has none."""
    words = F.split(lower_ascii(F.col("text")), "[^a-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(words).alias("word")).where("word <> ''")


@dataclass
class Letters:
    """Words between marks that no word contains, one after the other, so that grams of all of them are made at once."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Letters":
        text = "".join(f"\x02{word}\x03" for word in words.to_pylist())
        end = np.cumsum(pc.utf8_length(words).to_numpy().astype(np.int64) + 2)
        return cls(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.concatenate([[0], end[:-1]]).astype(np.int64), end)

    def grams(self, size: int) -> np.ndarray:
        """A 64-bit number for the gram of ``size`` letters that begins at each place; two grams with one number only cost a comparison more."""
        codes = np.concatenate([self.codes, np.zeros(size, np.uint64)])
        out = np.full(len(self.codes), size, np.uint64)
        for at in range(size):
            out = (out + codes[at : at + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out.view(np.int64)

    def left(self) -> np.ndarray:
        """Letters from each place to the end of its word."""
        return np.repeat(self.end, self.end - self.start) - np.arange(len(self.codes))


def _gram_counts(words: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each gram that could grow occurs in distinct words."""

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            letters = Letters.of(batch.column(0))
            left = letters.left()
            for length in range(SHORTEST_GRAM, LONGEST_GRAM):
                held.append(np.unique(letters.grams(length)[left >= length], return_counts=True))
                size += len(held[-1][0])
            if size > HELD_GRAMS:
                yield pa.RecordBatch.from_arrays([*map(pa.array, summed(held))], ["gram", "n"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, summed(held))], ["gram", "n"])

    return words.select("word").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def rare_grams(words: pa.Array, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest grams of each word, one more than one letter can affect: the word's number, the gram and its place.

    ``frequent`` holds the numbers of frequent grams in rising order, ``counts`` how frequent they are.
    """
    letters = Letters.of(words)
    left, places = letters.left(), np.arange(len(letters.codes))
    gram, length = letters.grams(SHORTEST_GRAM), np.full(len(places), SHORTEST_GRAM)

    def known(x: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(frequent, x), max(len(frequent) - 1, 0))
        return np.where(frequent[at] == x, counts[at], 0) if len(frequent) else np.zeros(len(x), np.int64)

    count = known(gram)
    for size in range(SHORTEST_GRAM + 1, LONGEST_GRAM + 1):
        grows = np.flatnonzero((length == size - 1) & (count > 0) & (left >= size))
        gram[grows], length[grows] = letters.grams(size)[grows], size
        count[grows] = known(gram[grows])
    own = np.repeat(np.arange(len(words)), letters.end - letters.start)
    whole = left >= SHORTEST_GRAM
    # One letter affects the grams that span it.
    begun = np.bincount(places[whole], minlength=len(places) + 1) - np.bincount((places + length)[whole], minlength=len(places) + 1)
    affected = np.maximum.reduceat(np.cumsum(begun), letters.start) if len(words) else np.zeros(0, int)
    order = np.lexsort((places, gram, count, ~whole, own))
    rank = places - letters.start[own]
    chosen = order[(rank <= affected[own]) & whole[order]]
    return own[chosen], gram[chosen], places[chosen] - letters.start[own[chosen]]


def _listed(words: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``(word, n, gram, place, letters)`` for the rarest grams of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, gram, place = rare_grams(batch.column(0), frequent, counts)
            letters = pc.utf8_length(batch.column(0)).cast(pa.int32())
            columns = [batch.column(0).take(pa.array(own)), batch.column(1).take(pa.array(own)), pa.array(gram), pa.array(place.astype(np.int32)), letters.take(pa.array(own))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "gram", "place", "letters"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, gram bigint, place int, letters int")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all pairs, either way round, that differ by one inserted, deleted or replaced letter.

    Takes distinct ``word`` of at least ``LEAST_LETTERS`` letters, with ``n``.  At that
    length one letter never affects all grams, so no pair is lost.
    """
    counts = reliable_checkpoint(_gram_counts(words))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Counts add up to the total, which bounds how many grams can reach this share of it.
    least = max(RARE, math.ceil(total / FREQUENT_GRAMS))
    frequent = sorted((r.gram, r.n) for r in counts.where(F.col("n") >= least).collect())
    listed = reliable_checkpoint(_listed(words, *(np.array([f[i] for f in frequent], np.int64) for i in (0, 1))))
    # Grams before the letter keep their place, those after it move if the lengths differ.  The longer word, or either of
    # two equally long ones, looks for the other.
    places = F.array(F.struct("place", "letters"), F.struct("place", (F.col("letters") - 1).alias("letters")), F.struct((F.col("place") - 1).alias("place"), (F.col("letters") - 1).alias("letters")))
    sought = listed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "gram", F.inline(places))
    pairs = listed.join(sought, ["gram", "place", "letters"]).where((F.length("other") > F.length("word")) | (F.col("other") > F.col("word")))
    pairs = reliable_checkpoint(pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct())
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def group_variants(words: DataFrame, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """For each distinct word its usual spelling.

    Takes one row per occurrence with column ``word``; words of fewer than
    ``LEAST_LETTERS`` letters or ``least_count`` occurrences are left out, null ones
    too.  Returns ``word``, ``n`` (occurrences), ``n_near`` (words one letter away),
    ``form`` and ``form_n``: the most frequent near word, the first in code-point order of
    equally frequent ones, if it is at least ``ratio`` times as frequent, else null;
    and ``root``, the last word reached from form to form.
    """
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = reliable_checkpoint(counted.where(F.col("n") >= least_count))
    best = near_words(counted).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    near = reliable_checkpoint(best.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is at least ``ratio`` times as frequent as the word before, so chains are short; each turn doubles the steps taken.
    most = counted.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(2.0, math.log(most, max(ratio, 2)) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = reliable_checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
