"""Labour-market analyses over the published tables: deadlines, concentration, lift, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import seconds_between
from hirelens.functions.skills import skill_group
from hirelens.operators.joins import ads_inner_skills

SECONDS_PER_DAY = 86400.0


def _days_open(ads: DataFrame) -> DataFrame:
    dated = ads.where(
        F.col("occupation").isNotNull() & F.col("publication_date").isNotNull() & F.col("application_deadline").isNotNull()
    )
    # Difference of wall-clock values, independent of the session time zone
    # (casting to instants would shift it by an hour across a DST change).
    seconds = seconds_between(F.col("publication_date"), F.col("application_deadline"))
    return dated.select("occupation", "job_id", (seconds / SECONDS_PER_DAY).alias("days"))


def days_to_deadline_stats(ads: DataFrame) -> DataFrame:
    """Per occupation: days between publication and deadline (mean, min, max) and bad rows."""
    days = _days_open(ads)
    ok = F.col("days") >= 0
    return days.groupBy("occupation").agg(
        F.count_if(ok).alias("ads"),
        F.avg(F.when(ok, F.col("days"))).alias("avg_days"),
        F.min(F.when(ok, F.col("days"))).alias("min_days"),
        F.max(F.when(ok, F.col("days"))).alias("max_days"),
        F.count_if(~ok).alias("bad_rows"),
    )


def approx_deadline_quantiles(ads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days open per occupation.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not
    grow with the rows of a large occupation; rank error is about 1/accuracy.
    """
    days = _days_open(ads).where(F.col("days") >= 0)
    return days.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("ads"),
        F.percentile_approx("days", 0.5, accuracy).cast("double").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("double").alias("p90_days"),
    )


def approx_distinct_employers(ads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employers per region (relative error ``rsd``)."""
    rows = ads.where(F.col("region").isNotNull() & F.col("employer_name").isNotNull())
    return rows.groupBy("region").agg(F.approx_count_distinct("employer_name", rsd).cast("double").alias("employers_estimate"))


def approx_top_skills(links: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Skill names holding at least ``min_share`` of all link rows, with their share.

    One aggregation pass: each task pre-counts its rows per name (map-side
    combine), so the shuffle carries at most one row per name per task and a
    name holding a third of all rows costs no more than any other.  The shares
    are exact, which is within any error an approximate sketch would allow.
    """
    counts = links.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    # total is a single row: a proven one-row broadcast.
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    shares = joined.select("skill_name", (F.col("n") / F.col("total")).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def employer_concentration(ads: DataFrame) -> DataFrame:
    """Per region: ads, employers, top employer's share and the Herfindahl index of shares."""
    rows = ads.where(F.col("job_id").isNotNull() & F.col("region").isNotNull() & F.col("employer_name").isNotNull())
    region_ads = rows.groupBy("region").agg(F.count_distinct("job_id").alias("ads"))
    per_employer = rows.groupBy("region", "employer_name").agg(F.count_distinct("job_id").alias("n"))
    shares = per_employer.join(region_ads, "region").select("region", "ads", (F.col("n") / F.col("ads")).alias("share"))
    return shares.groupBy("region").agg(
        F.first("ads").alias("ads"),
        F.count(F.lit(1)).alias("employers"),
        F.max("share").alias("top_employer_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )


def skill_groups_per_city(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ads per core skill group within each city."""
    rows = ads_inner_skills(ads, links).where(F.col("city").isNotNull())
    grouped = rows.select("city", "job_id", skill_group(F.col("skill_name")).alias("skill_group")).where(
        F.col("skill_group").isNotNull()
    )
    return grouped.groupBy("city", "skill_group").agg(F.count_distinct("job_id").alias("job_count"))


def skill_demand_trend(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Weekly distinct ads per core skill group and their share of the week's ads."""
    week = F.trunc(F.to_date("publication_date"), "week")  # the Monday of the ISO week
    dated = ads.where(F.col("job_id").isNotNull() & F.col("publication_date").isNotNull())
    week_ads = dated.groupBy(week.alias("week")).agg(F.count_distinct("job_id").alias("week_ads"))
    rows = ads_inner_skills(dated, links).select(
        week.alias("week"), "job_id", skill_group(F.col("skill_name")).alias("skill_group")
    )
    groups = rows.where(F.col("skill_group").isNotNull()).groupBy("week", "skill_group").agg(
        F.count_distinct("job_id").alias("job_count")
    )
    return groups.join(week_ads, "week").select(
        "week", "skill_group", "job_count", "week_ads", (F.col("job_count") / F.col("week_ads")).alias("share")
    )


def skill_lift_by_city(ads: DataFrame, links: DataFrame, min_pair_ads: int = 10) -> DataFrame:
    """Lift of each skill in each city: (pair ads / city ads) / (skill ads / all ads)."""
    keyed = ads.where(F.col("job_id").isNotNull())
    all_ads = keyed.agg(F.count_distinct("job_id").alias("all_ads"))
    city_ads = keyed.where(F.col("city").isNotNull()).groupBy("city").agg(F.count_distinct("job_id").alias("city_ads"))
    inner = ads_inner_skills(keyed, links)
    skill_ads = inner.groupBy("skill_name").agg(F.count_distinct("job_id").alias("skill_ads"))
    pair_ads = (
        inner.where(F.col("city").isNotNull())
        .groupBy("city", "skill_name")
        .agg(F.count_distinct("job_id").alias("pair_ads"))
        .where(F.col("pair_ads") >= min_pair_ads)
    )
    # all_ads is one row: a proven one-row broadcast.
    joined = (
        pair_ads.join(city_ads, "city")
        .join(skill_ads, "skill_name")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(all_ads.withColumn("_one", F.lit(1))), "_one")
    )
    return joined.select(
        "city",
        "skill_name",
        "pair_ads",
        "city_ads",
        "skill_ads",
        ((F.col("pair_ads") / F.col("city_ads")) / (F.col("skill_ads") / F.col("all_ads"))).alias("lift"),
    )


def open_ads_as_of(ads: DataFrame, as_of: str = "2025-06-01 00:00:00") -> DataFrame:
    """Distinct ads per occupation open for applications at ``as_of`` (both ends included)."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    open_rows = ads.where(
        F.col("job_id").isNotNull()
        & F.col("occupation").isNotNull()
        & (F.col("publication_date") <= moment)
        & (moment <= F.col("application_deadline"))
    )
    counts = open_rows.groupBy("occupation").agg(F.count_distinct("job_id").alias("open_ads"))
    return counts.orderBy(F.col("open_ads").desc(), "occupation")


def salary_type_by_occupation(ads: DataFrame) -> DataFrame:
    """Per occupation and salary type: distinct ads and their share of the occupation's ads with a salary type."""
    rows = ads.where(F.col("job_id").isNotNull() & F.col("occupation").isNotNull() & F.col("salary_type").isNotNull())
    pairs = rows.groupBy("occupation", "salary_type").agg(F.count_distinct("job_id").alias("job_count"))
    totals = rows.groupBy("occupation").agg(F.count_distinct("job_id").alias("occupation_ads"))
    return pairs.join(totals, "occupation").select(
        "occupation", "salary_type", "job_count", "occupation_ads", (F.col("job_count") / F.col("occupation_ads")).alias("share")
    )
