"""Ads and employers for every combination of place, occupation and employment type, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["region", "city", "occupation", "employment_type"]


def market_cube(ads: DataFrame) -> DataFrame:
    """Distinct ads and employers per subset of ``DIMENSIONS`` and combination of its values, from one read.

    ``grouped_by`` names the subset's columns, so that an unknown value can be told
    from a subtotal, where the column is null too.  Without any row the grand total remains.
    """
    if ads.isEmpty():
        nothing = [F.lit(None).cast("string").alias(c) for c in DIMENSIONS]
        return ads.sparkSession.range(1).select(F.lit("").alias("grouped_by"), *nothing, F.lit(0).cast("bigint").alias("ads"), F.lit(0).cast("bigint").alias("employers"))
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS))
    counts = ads.cube(*DIMENSIONS).agg(grouped_by.alias("grouped_by"), F.count_distinct("job_id").alias("ads"), F.count_distinct("employer_name").alias("employers"))
    return counts.select("grouped_by", *DIMENSIONS, "ads", "employers")
