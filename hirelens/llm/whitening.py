"""Whitening embeddings along the strongest principal components.

Entries are first rounded down to whole steps, so sums over any number of vectors
are exact.  The covariance of the distinct vectors is summed on the executors; its
leading eigenvectors come from contour integration.  Solutions of shifted systems
at points of a circle in the complex plane, added up, keep of random vectors just
the part that belongs to the eigenvalues inside.  Rayleigh-Ritz extracts these, and
the signs of a factorization tell how many there must be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.vectors import lists, matrix
from hirelens.session import reliable_checkpoint

CONTOUR_POINTS = 8
# Eigenvalues below this share of the trace are rounding errors.
NOTHING = 1e-13
# Eigenvalues are told apart to this share of their size before they are computed.
NEAR = 1e-6


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive ones of the blocks in its factorization."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        own = np.abs(np.diag(left))
        size, pivot = own.max(), [int(own.argmax())]
        off = np.abs(left - np.diag(np.diag(left)))
        if size < 0.64 * off.max():
            pivot = list(np.unravel_index(off.argmax(), off.shape))
        elif not size:
            break
        block, rest = left[np.ix_(pivot, pivot)], np.delete(np.arange(len(left)), pivot)
        above += int((np.linalg.eigvalsh(block) > 0).sum())
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues in (``low``, ``high``) in falling order, with unit eigenvectors as columns."""
    inside = count_above(matrix, low) - count_above(matrix, high)
    middle, radius, size = (low + high) / 2, (high - low) / 2, len(matrix)
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(1j * math.pi / 2 * (1 - points))
    width = min(size, 2 * inside + 8)
    basis = np.random.default_rng(seed).standard_normal((size, width))
    scale = np.abs(matrix).sum(1).max()
    for _ in range(60):
        kept = sum(w / 2 * (radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, basis)).real for t, w in zip(turns, weights))
        basis = np.linalg.qr(kept)[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixes
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        errors = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0)
        if len(found) == inside and errors.max(initial=0) <= 1e-13 * math.sqrt(size) * scale:
            return values[found], basis[:, found]
    raise ArithmeticError(f"found {len(found)} of {inside} eigenvalues between {low} and {high}")


def _place(matrix: np.ndarray, number: int, high: float) -> float:
    """A shift just below the eigenvalue with this number, counted from the largest."""
    low = 0.0
    while high - low > NEAR * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
    return low


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest positive eigenvalues of a covariance matrix, falling, with unit eigenvectors as columns."""
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    high, positive = 1.01 * trace, count_above(matrix, NOTHING * trace)
    wanted = inside = min(most, positive)
    last = _place(matrix, wanted, high)
    # The interval ends halfway to the next eigenvalue; one that ties with the last wanted is taken in.
    while (following := _place(matrix, inside + 1, high) if inside < positive else 0.0) > last - 4 * NEAR * high and inside < positive:
        inside += 1
    low = (last + following) / 2 if inside < positive or last > 4 * NEAR * high else NOTHING * trace
    # A narrow circle tells eigenvalues near its ends apart better.
    top = _place(matrix, 1, high)
    values, vectors = eigenpairs_between(matrix, low, top + max((top - low) / 8, 4 * NEAR * high))
    values, vectors = values[:wanted], vectors[:, :wanted]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(wanted)])


def _summed_products(rows: DataFrame, width: int, transform) -> np.ndarray:
    """The sum over all ``x`` of the outer product of ``transform(x)`` with itself; each task sends one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = transform(matrix(batch.column(0), width))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), lists(total)], ["i", "row"])

    cells = rows.select("x").mapInArrow(run, "i bigint, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    summed = cells.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = 1 + max((c.i for c in summed), default=-1)
    out = np.zeros((size, size))
    for c in summed:
        out[c.i, c.j] = c.v
    return (out + out.T) / 2


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector on the ``components`` strongest principal components, scaled to unit variance.

    Takes ``vec_id`` and ``embedding``.  Entries become whole steps of
    1/``steps``, rounded down.  Mean and covariance are those of the distinct
    vectors.  Returns one row per vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times n squared, exact; null beyond a bigint), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``, how
    far the covariance of the whitened vectors is from the identity.

    Rows whose vector is null or has null or non-finite entries are left out, and
    repeated rows stay.  Shorter vectors count as filled up with zeros.  Components
    without variance don't count, so that a table with one distinct vector gives no rows.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("bigint"))
    rows = embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("x"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))))
    distinct = reliable_checkpoint(rows.select("x").distinct())
    n = distinct.count()
    sums = dict(distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)"))).collect())
    sums = [int(sums.get(i, 0)) for i in range(width)]
    if not n or not width:
        return embeddings.sparkSession.createDataFrame([], schema)
    mean = np.array([s / n for s in sums])
    covariance = _summed_products(distinct, width, lambda x: x - mean) / n
    values, vectors = leading_eigenpairs(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(_summed_products(distinct, width, lambda x: (x - mean) @ scaled) / n - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(covariance)

    def deviations(x: np.ndarray) -> list[int | None]:
        largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
        exact = np.int64 if width * largest**2 < 2**63 else object
        found = ((x.astype(exact) * n - np.array(sums, exact)) ** 2).sum(1).tolist()
        return [d if d < 2**63 else None for d in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(values):
                ids, column = batch.column(0), batch.column(1)
                x = column.flatten().to_numpy().reshape(-1, width)
                order = np.repeat(np.arange(len(x)), len(values))
                part = pa.array(deviations(x), pa.int64()).take(pa.array(order))
                own = [np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x)), np.full(len(order), n)]
                end = [((x - mean) @ scaled).ravel(), np.tile(explained, len(x)), np.full(len(order), error)]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(order)), *map(pa.array, own), part, *map(pa.array, end)], schema=target)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))
    return rows.mapInArrow(run, schema)
