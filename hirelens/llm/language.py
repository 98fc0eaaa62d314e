"""Language identification by rank-order profiles of letter n-grams.

A language's profile ranks its most frequent n-grams.  A document gets the
language whose profile is nearest to its own ranking by out-of-place distance:
the sum, over the document's n-grams, of how far their ranks differ.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.rows import map_rows

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Long texts are counted in parts of this many letters, which bounds memory.
PART_LETTERS = 1 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters or word bounds, as integers, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.int32)
    codes[~_is_letter()[codes]] = 0
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Parts overlap by two letters, so that each n-gram begins in one of them; most texts are one part.
    found = [_part_grams(codes[at : at + PART_LETTERS + 2].astype(np.int64)) for at in range(0, len(codes), PART_LETTERS)]
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


def _part_grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that begin among the first ``PART_LETTERS`` letters or bounds."""
    pairs = codes[:-1] << 21 | codes[1:]
    single = codes[:PART_LETTERS]
    grams = np.concatenate([single[single > 0], pairs[:PART_LETTERS], (pairs[:-1] << 21 | codes[2:])[:PART_LETTERS]])
    grams.sort()
    at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, np.int64)
    return grams[at], np.diff(np.append(at, len(grams)))


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams first, equal counts by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample_per_language`` documents of each language are read, chosen by
    a hash of their id.  Rows without text or language teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    seen = labelled.groupBy("lang").count().collect()
    if not seen:
        return {}
    share = F.create_map(*(F.lit(x) for r in seen for x in (r["lang"], min(1.0, sample_per_language / r["count"]))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def start():
        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            totals: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
            for lang, text in rows:
                total = totals[lang]
                for gram, n in zip(*(x.tolist() for x in count_grams(text))):
                    total[gram] += n
            for lang, total in totals.items():
                for gram, n in total.items():
                    yield lang, gram, n

        return run

    counts = map_rows(sample.select("lang", "text"), "lang string, gram bigint, n bigint", start)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles[row["lang"]].append(row["gram"])
    return dict(profiles)


def predict_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    ``lang_pred`` is ``und`` with score 0 where a text is null or has no letter,
    or where no profile was learned.  The score is 1 for a ranking equal to the
    profile and 0 for one that shares nothing with it.  Equal distances go to the
    first language by name.
    """

    def start():
        tables = []
        for lang, profile in sorted(profiles.items()):
            grams = np.array(profile, np.int64)
            order = np.argsort(grams)
            tables.append((lang, grams[order], order))

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                own = ranked(*count_grams(text or ""), size)
                if not len(own) or not tables:
                    yield doc_id, UNKNOWN, 0.0
                    continue
                place, best = np.arange(len(own)), None
                for lang, grams, ranks in tables:
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    distance = int(np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - place), size), size).sum())
                    if best is None or distance < best[0]:
                        best = distance, lang
                yield doc_id, best[1], 1 - best[0] / (size * len(own))

        return run

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, lang_pred string, score double", start)
