"""CSV export and import of the published tables, loss-free for awkward text.

Spark's CSV defaults trim outer spaces on write, split quoted line breaks on
read and use backslash escapes; these options keep commas, quotes, CR LF,
trailing backslashes, outer spaces and words like ``NA`` intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Microsecond timestamps without zone, so values read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as headed UTF-8 CSV; returns the rows written.

    The count is observed during the write itself, not by a second pass.
    """
    observation = Observation(f"rows:{path}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(observation.get["rows"])


def write_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each table to ``<base>/<name>``; returns ``(table_name, row_count)``."""
    counts = [(name, write_csv(df, f"{base.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_csv`` with its declared schema; empty text becomes null."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
