"""One row per ad and one spelling per name in the published ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import variant_key
from hirelens.schema import AD_COLUMNS
from hirelens.session import reliable_checkpoint

NAMES = ["employer_name", "city", "region", "occupation"]


def usual_spellings(ads: DataFrame) -> DataFrame:
    """``(name, value, usual)`` for every value of ``NAMES`` that has a more usual spelling.

    Spellings differ in case, outer white space or Unicode form; the most frequent one
    counts, the smallest of equally frequent ones.
    """
    values = ads.select(F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in NAMES)))).where("value is not null")
    counted = reliable_checkpoint(values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("key", variant_key(F.col("value"))))
    usual = counted.groupBy("name", "key").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("usual"))
    return counted.join(usual, ["name", "key"]).where("value <> usual").select("name", "value", "usual")


def clean_published_ads(ads: DataFrame) -> DataFrame:
    """One row per ``job_id``: its latest deadline, then latest publication, then smallest title, with usual spellings.

    A missing region becomes the one that most of the city's ads have.  Ads without id are left out.
    """
    order = [F.desc_nulls_last("application_deadline"), F.desc_nulls_last("publication_date"), *(F.asc_nulls_last(c) for c in ["title", *AD_COLUMNS])]
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy(*order))
    rows = ads.where("job_id is not null").withColumn("rank", rank).where("rank = 1").select(*AD_COLUMNS)
    spellings = reliable_checkpoint(usual_spellings(ads))
    for name in NAMES:
        own = spellings.where(F.col("name") == name).select(F.col("value").alias(name), "usual")
        rows = rows.join(own, name, "left").withColumn(name, F.coalesce("usual", name)).drop("usual")
    rows = reliable_checkpoint(rows)
    placed = rows.where("city is not null and region is not null").groupBy("city", "region").agg(F.count(F.lit(1)).alias("n"))
    regions = placed.groupBy("city").agg(F.min(F.struct(-F.col("n"), "region"))["region"].alias("usual"))
    return rows.join(regions, "city", "left").withColumn("region", F.coalesce("region", "usual")).select(*AD_COLUMNS)
