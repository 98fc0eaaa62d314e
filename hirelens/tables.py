"""Loading the raw and published tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.schema import SEARCH_PAGES


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw responses with the declared nested schema.

    Fields the service dropped come back as null and extra fields are not
    read, so the raw operators see one shape whatever the files carry.
    """
    return read_table(spark, folder, "search_pages", SEARCH_PAGES)


@dataclass(frozen=True)
class JobTables:
    """The three published tables, read lazily from one folder."""

    job_ads: DataFrame
    skills: DataFrame
    job_ad_skills: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "JobTables":
        return cls(
            job_ads=read_table(spark, folder, "job_ads"),
            skills=read_table(spark, folder, "skills"),
            job_ad_skills=read_table(spark, folder, "job_ad_skills"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {"job_ads": self.job_ads, "skills": self.skills, "job_ad_skills": self.job_ad_skills}
