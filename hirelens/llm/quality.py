"""Document quality: fixed rules, and an isolation forest over the rules' statistics.

The forest splits the documents' statistics at random.  Documents that few splits
set apart are anomalous.  All labelled documents, good and bad, tell which statistics
matter, how many documents each split leaves together, and how anomalous a document
may be before it is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.rows import map_rows
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACE = re.compile(r"[\x20\x09-\x0D]+")
LEAST_WORDS = 50
MOST_REPEATED = 0.5
TREES, TREE_ROWS = 100, 256
# The share of a tree's rows that are bad documents; more would not be anomalous.
BAD_ROWS = 0.1
# Documents of each label whose statistics the random splits are drawn between.
SPLIT_ROWS = 10_000
# Scores, and logarithms of features, are counted in steps of this size.
STEP = 1e-4
LOST_GOOD = 0.002


def statistics(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS`` for a whole text.  Words end at ASCII white space."""
    words = SPACE.sub(" ", text).strip(" ").split(" ") if text else []
    if words == [""]:
        words = []
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif SPACE.sub("", line):
            seen.add(line)
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), repeated_lines, _repeated_words(words)


def _repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text has more than once, the first occurrence included."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Pairs are numbered anew, so that a window fits one integer however many words there are.
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    hit = np.flatnonzero(count[place] > 1)
    marked = np.zeros(len(words), bool)
    for i in range(3):
        marked[hit + i] = True
    return int(marked.sum())


def fails_rules(stats: tuple[int, ...]) -> bool:
    """Whether a text is too short or mostly repeats itself."""
    return stats[0] < LEAST_WORDS or stats[4] > MOST_REPEATED * stats[0]


def features(stats: np.ndarray) -> np.ndarray:
    """Statistics (rows of ``STATISTICS``) as length-independent features."""
    words = np.maximum(stats[:, 0], 1)
    return np.column_stack([stats[:, 1] / words, stats[:, 2] / words, stats[:, 3] / np.sqrt(words), stats[:, 4] / words])


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over ``n`` rows ends a search."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def _shares(counts: np.ndarray) -> np.ndarray:
    """For rows of (good, bad) counts in rising order of a value, the shares of both kinds up to each value."""
    return np.cumsum(counts, axis=0) / np.maximum(counts.sum(0), 1)


def _threshold(steps: np.ndarray, counts: np.ndarray, lost_good: float) -> float:
    """The score between both kinds that parts them best and leaves at most a share of ``lost_good`` good ones above it.

    ``counts`` has the good and bad documents with a score in each of ``steps``, which end at ``STEP`` times their number.
    """
    good, bad = _shares(counts).T
    allowed = np.flatnonzero(good >= 1 - lost_good)
    best = allowed[np.argmax((good - bad)[allowed])] if counts[:, 1].any() else allowed[0]
    following = steps[best + 1] - 1 if best + 1 < len(steps) else steps[best]
    return float((steps[best] + following) / 2 * STEP)


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: split feature (-1 in leaves), split value and path length at each node."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    rows: int

    @classmethod
    def fit(cls, good: np.ndarray, bad: np.ndarray, separation: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> "IsolationForest":
        """Trees over rows of both kinds that mostly split the features in which the kinds differ.

        A branch ends where its rows are equal in the feature drawn, so good
        rows are not set apart by features that say little.  ``separation`` tells
        for each feature how much the kinds differ.
        """
        rng = np.random.default_rng(seed)
        n_bad = min(len(bad), round(BAD_ROWS * tree_rows))
        n_good = min(len(good), tree_rows - n_bad)
        rows = n_good + n_bad
        both = np.concatenate([good, bad])
        weights = separation ** 2 * (both.max(0) > both.min(0))
        if not weights.any():
            weights = np.ones(both.shape[1])
        weights /= weights.sum()
        depth = max(1, math.ceil(math.log2(max(rows, 2))))
        nodes = 2 ** (depth + 1)
        feature, value, path = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            own = np.concatenate([part[rng.choice(len(part), n, replace=False)] for part, n in ((good, n_good), (bad, n_bad)) if n])
            todo = [(1, 0, own)]
            while todo:
                node, level, own = todo.pop()
                f = rng.choice(len(weights), p=weights)
                least, most = (own[:, f].min(), own[:, f].max()) if len(own) else (0, 0)
                if level == depth or least == most:
                    path[t, node] = level + _mean_path(len(own))
                    continue
                at = rng.uniform(least, most)
                feature[t, node], value[t, node] = f, at
                left = own[:, f] <= at
                todo += [(2 * node, level + 1, own[left]), (2 * node + 1, level + 1, own[~left])]
        return cls(feature, value, path, rows)

    def leaves(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf of every row."""
        every = np.arange(len(data))
        for feature, value in zip(self.feature, self.value):
            node = np.ones(len(data), np.int64)
            while (inner := feature[node] >= 0).any():
                right = data[every, np.maximum(feature[node], 0)] > value[node]
                node = np.where(inner, 2 * node + right, node)
            yield node

    def weigh(self, shares: np.ndarray) -> None:
        """Set the path lengths by the share of all documents in each leaf."""
        level = np.floor(np.log2(np.maximum(np.arange(self.path.shape[1]), 1)))
        self.path = level + _mean_path(self.rows * shares)

    def score(self, data: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; long paths score low."""
        total = sum(path[node] for path, node in zip(self.path, self.leaves(data)))
        return 2.0 ** (-total / len(self.feature) / max(float(_mean_path(self.rows)), 1.0))


def _measure(docs: DataFrame, extra: str | None = None) -> DataFrame:
    kept = ["doc_id", *([extra] if extra else [])]

    def start():
        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for *own, text in rows:
                yield *own, *statistics(text or "")

        return run

    types = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} bigint" for c in STATISTICS]
    return map_rows(docs.select(*kept, "text"), ", ".join(types), start)


def _counted(rows: DataFrame, keys: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Good and bad documents by the keys that ``keys`` gives them in each of several groups: per group the keys in rising order and their counts.

    ``rows`` has ``quality`` and ``STATISTICS``; keys are few, however many rows there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = np.column_stack([c.to_numpy() for c in batch.columns])
            for group, key in keys(features(data[:, 1:])):
                found, n = np.unique(2 * key.astype(np.int64) + (data[:, 0] == 0), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), group)), pa.array(found), pa.array(n)], ["part", "key", "n"])

    table = rows.mapInArrow(run, "part bigint, key bigint, n bigint").groupBy("part", "key").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    out = {}
    for group in np.unique(table[:, 0]).tolist():
        own = table[table[:, 0] == group]
        key, place = np.unique(own[:, 1] // 2, return_inverse=True)
        counts = np.zeros((len(key), 2))
        counts[place, own[:, 1] % 2] = own[:, 2]
        out[group] = key, counts
    return out


def learn_forest(docs: DataFrame, labels: DataFrame, lost_good: float = LOST_GOOD) -> tuple[IsolationForest, float] | None:
    """A forest and the highest score to keep, learned from all labelled documents.

    The threshold lies between the scores of both labels and leaves at most a
    share of ``lost_good`` of the documents with ``quality`` 1 above it.  Without
    documents of that label there is no forest.  Documents with both labels teach nothing.
    Each tree's random splits are drawn between a few documents' statistics, as in any isolation
    forest; what they are worth is counted over all.
    """
    labelled = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most")
    if labelled.count() <= BROADCAST_ROW_LIMIT:
        measured = _measure(docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id"), "quality")
    else:
        # Texts are longer than their statistics, so they are measured where they lie.
        measured = _measure(docs).join(labelled, "doc_id")
    passed = (F.col("n_words") >= LEAST_WORDS) & (F.col("n_repeat_words") <= MOST_REPEATED * F.col("n_words"))
    measured = reliable_checkpoint(measured.where(passed).select("doc_id", "quality", *STATISTICS))
    seen = {r.quality: r["count"] for r in measured.groupBy("quality").count().collect()}
    if not seen.get(1):
        return None
    rows = measured.select("quality", *STATISTICS)
    values = _counted(rows, lambda x: enumerate((np.log1p(x) / (10 * STEP)).round().T))
    separation = np.array([np.abs(np.diff(_shares(counts))).max() if seen.get(0) else 1.0 for _, (_, counts) in sorted(values.items())])

    share = F.when(F.col("quality") == 1, SPLIT_ROWS / seen[1]).otherwise(SPLIT_ROWS / max(seen.get(0, 0), 1))
    drawn = measured.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(*rows.columns).orderBy(*rows.columns).toPandas().to_numpy()
    forest = IsolationForest.fit(*(features(drawn[drawn[:, 0] == label, 1:]) for label in (1, 0)), separation)

    shares = np.zeros(forest.path.shape)
    kinds = np.array([1 - BAD_ROWS, BAD_ROWS]) if seen.get(0) else np.array([1.0, 0.0])
    for tree, (leaf, counts) in _counted(rows, lambda x: enumerate(forest.leaves(x))).items():
        shares[tree, leaf] = counts / np.maximum(counts.sum(0), 1) @ kinds
    forest.weigh(shares)
    return forest, _threshold(*_counted(rows, lambda x: [(0, np.ceil(forest.score(x) / STEP))])[0], lost_good)


def judge(docs: DataFrame, model: tuple[IsolationForest, float] | None) -> DataFrame:
    """Per document its statistics, ``base_failed``, the anomaly ``score`` and ``kept``.

    A null text has no words and fails the rules.  Without a model the rules
    alone decide, with score 0.  Repeated rows stay.
    """
    def start():
        def flush(held: list[tuple]) -> Iterator[tuple]:
            stats = np.array([h[1] for h in held])
            forest, most = model or (None, 1.0)
            scores = forest.score(features(stats)) if forest else np.zeros(len(held))
            for (doc_id, own), score in zip(held, scores.tolist()):
                failed = fails_rules(own)
                yield doc_id, *own, failed, score, not failed and score <= most

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            held = []
            for doc_id, text in rows:
                held.append((doc_id, statistics(text or "")))
                if len(held) == 4096:
                    yield from flush(held)
                    held = []
            if held:
                yield from flush(held)

        return run

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"{c} bigint" for c in STATISTICS), "base_failed boolean, score double, kept boolean"])
    return map_rows(docs.select("doc_id", "text"), schema, start)
