"""Prepares a corpus for training, stage by stage, each written before the next reads it.

Language identification, near-duplicate removal, benchmark decontamination,
secret redaction and word BPE.  Every stage takes the documents that the one
before kept and returns them with their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import pipeline
from hirelens.session import fresh_dir
from hirelens.tables import read_table

STAGES = [
    ("language", pipeline.keep_known_languages),
    ("near duplicates", pipeline.keep_one_of_each_group),
    ("decontamination", pipeline.drop_contaminated),
    ("secrets", pipeline.redact_secrets),
    ("tokens", pipeline.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
