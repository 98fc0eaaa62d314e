"""Running plain Python functions over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLUSH_ROWS = 1024
FLUSH_BYTES = 8 << 20


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[[Iterable[tuple]], Iterator[tuple]]]) -> DataFrame:
    """Apply a Python generator to the rows of each partition.

    ``start`` runs once per task and returns a function from an iterable of row
    tuples to output tuples.  Output leaves in batches of bounded rows and
    bytes, so one task never holds more than a batch of long texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, FLUSH_ROWS):
                    part = batch.slice(at, FLUSH_ROWS)
                    yield from zip(*(column.to_pylist() for column in part.columns))

        held: list[tuple] = []
        size = 0
        for row in start()(rows()):
            held.append(row)
            size += sum(len(x) for x in row if isinstance(x, (str, bytes)))
            if len(held) >= FLUSH_ROWS or size >= FLUSH_BYTES:
                yield _batch(held, target)
                held, size = [], 0
        if held:
            yield _batch(held, target)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def ids_repeat(docs: DataFrame) -> bool:
    """Whether some ``doc_id`` has more than one row; reads the ids alone."""
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def text_id() -> Column:
    """An id that rows share only if they agree in ``doc_id`` and ``text``."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256))


def by_document(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``find(docs)``, which needs unique ids, also where ids repeat: every row then gets what is found for its own text.

    ``find`` takes ``doc_id`` and ``text`` and returns one row per document with ``doc_id``.
    """
    if not ids_repeat(docs):
        return find(docs)
    rows = docs.select(F.col("doc_id").alias("_id"), text_id().alias("_text_id"), "text")
    found = find(rows.select(F.col("_text_id").alias("doc_id"), "text").distinct())
    others = [c for c in found.columns if c != "doc_id"]
    return rows.select("_id", "_text_id").join(found.withColumnRenamed("doc_id", "_text_id"), "_text_id").select(F.col("_id").alias("doc_id"), *others)
