"""Daily summaries of the market that add up over any range of days.

Each summary is a theta sketch of the values seen on a day in a region.  The union of
sketches estimates distinct values over all their days, so ads that stay for weeks count
once, and no date range needs the ads again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to 2^15 values a sketch is exact; beyond, its standard error is about 0.6 %.
SKETCH_SIZE = 15
MEASURES = ["ads", "employers", "cities", "skills"]


def daily_summaries(ads: DataFrame, links: DataFrame) -> DataFrame:
    """One row per publication day and region with a sketch for each of ``MEASURES``.

    Ads without publication date or region are left out.
    """
    dated = ads.where("publication_date is not null and region is not null").withColumn("day", F.to_date("publication_date"))
    # Sketches skip empty text, which is a value like any other here.
    text = lambda name: F.concat(F.lit("="), F.col(name))
    values = {"ads": F.col("job_id"), "employers": text("employer_name"), "cities": text("city")}
    days = dated.groupBy("day", "region").agg(*(F.theta_sketch_agg(v, SKETCH_SIZE).alias(name) for name, v in values.items()))
    asked = dated.select("day", "region", "job_id").distinct().join(links.select("job_id", "skill_id").distinct(), "job_id")
    skills = asked.groupBy("day", "region").agg(F.theta_sketch_agg("skill_id", SKETCH_SIZE).alias("skills"))
    return days.join(skills, ["day", "region"], "left")


def _estimates() -> list[Column]:
    return [F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE)), F.lit(0)).cast("double").alias(name) for name in MEASURES]


def market_kpis(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct ads, employers, cities and skills per region from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("region").agg(*_estimates())


def rolling_market_kpis(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same for the ``days`` days up to each day until the last summary's; a day and region without ads in that time give no row."""
    last = summaries.agg(F.max("day")).first()[0]
    windows = F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))))
    return summaries.withColumn("day", windows).groupBy("day", "region").agg(*_estimates())
