"""Market overview and skill measures over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.joins import ads_inner_skills


def overview_kpis(ads: DataFrame) -> DataFrame:
    """Distinct ads, employers, cities and occupations, and the latest publication time."""
    return ads.agg(
        F.count_distinct("job_id").alias("total_job_ads"),
        F.count_distinct("employer_name").alias("unique_employers"),
        F.count_distinct("city").alias("unique_cities"),
        F.count_distinct("occupation").alias("unique_occupations"),
        F.max("publication_date").alias("latest_publication"),
    )


def ads_by_day(ads: DataFrame) -> DataFrame:
    """Distinct ads per calendar day of publication, oldest day first."""
    dated = ads.where(F.col("publication_date").isNotNull()).select(
        F.to_date("publication_date").alias("publication_day"), "job_id"
    )
    return dated.groupBy("publication_day").agg(F.count_distinct("job_id").alias("job_count")).orderBy("publication_day")


def recent_ads(ads: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently published ad rows (newest first, then job_id, then title)."""
    if n <= 0:
        raise ValueError("n must be positive")
    return (
        ads.where(F.col("publication_date").isNotNull())
        .select("job_id", "title", "employer_name", "city", "occupation", "publication_date")
        .orderBy(F.col("publication_date").desc(), F.col("job_id").asc_nulls_last(), F.col("title").asc_nulls_last())
        .limit(n)
    )


def skill_kpis(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Link rows, distinct skill ids and the most linked skill name (ties: smallest name)."""
    per_name = links.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
    link_side = per_name.agg(
        F.sum("n").alias("skill_mentions"),
        # The smallest (-count, name) is the largest count, then the smallest name.
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("skill_name").alias("name"))).alias("best"),
    )
    skill_side = skills.agg(F.count_distinct("skill_id").alias("unique_skills"))
    # Two one-row aggregates combined by union and a second aggregate.
    both = link_side.select("skill_mentions", "best", F.lit(None).cast("bigint").alias("unique_skills")).unionByName(
        skill_side.select(
            F.lit(None).cast("bigint").alias("skill_mentions"),
            F.lit(None).cast(link_side.schema["best"].dataType).alias("best"),
            "unique_skills",
        )
    )
    return both.agg(
        F.coalesce(F.max("skill_mentions"), F.lit(0)).cast("bigint").alias("skill_mentions"),
        F.coalesce(F.max("unique_skills"), F.lit(0)).cast("bigint").alias("unique_skills"),
        F.max("best.name").alias("top_skill"),
    )


def skill_type_by_skill(links: DataFrame) -> DataFrame:
    """Must-have and nice-to-have link rows per skill name."""
    counts = links.groupBy("skill_name").agg(
        F.count_if(F.col("skill_type") == "must_have").alias("must_have"),
        F.count_if(F.col("skill_type") == "nice_to_have").alias("nice_to_have"),
    )
    return counts.orderBy((F.col("must_have") + F.col("nice_to_have")).desc(), "skill_name")


def skills_by_occupation(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ads per (occupation, skill) pair, long form."""
    rows = ads_inner_skills(ads, links).where(F.col("occupation").isNotNull())
    return rows.groupBy("occupation", "skill_name").agg(F.count_distinct("job_id").alias("job_count"))


def skills_by_occupation_wide(ads: DataFrame, links: DataFrame) -> DataFrame:
    """The same matrix with one column per occupation (for display)."""
    return skills_by_occupation(ads, links).groupBy("skill_name").pivot("occupation").agg(F.first("job_count"))


def top_skills_per_occupation(ads: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` skills in the most distinct ads within each occupation, ranked 1..k."""
    if k <= 0:
        raise ValueError("k must be positive")
    pairs = skills_by_occupation(ads, links)
    # Ranked rows are already aggregated: a partition holds at most one row per skill.
    rank = Window.partitionBy("occupation").orderBy(F.col("job_count").desc(), "skill_name")
    ranked = pairs.withColumn("skill_rank", F.row_number().over(rank)).where(F.col("skill_rank") <= k)
    return ranked.select("occupation", "skill_rank", "skill_name", "job_count")


MARKET_DIMENSIONS = ["employer_name", "city", "region"]


def market_leaders(ads: DataFrame) -> DataFrame:
    """Top employer, city and region by distinct ads; always three rows."""
    stacked = ads.select(
        "job_id",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in MARKET_DIMENSIONS])),
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("dimension", "value").agg(F.count_distinct("job_id").alias("job_count"))
    best = counts.groupBy("dimension").agg(
        F.min(F.struct((-F.col("job_count")).alias("neg"), F.col("value").alias("value"))).alias("best")
    )
    dims = ads.sparkSession.createDataFrame([(d, i) for i, d in enumerate(MARKET_DIMENSIONS)], "dimension string, _o int")
    return (
        dims.join(best, "dimension", "left")
        .select(
            "dimension",
            F.col("best.value").alias("leader"),
            F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("job_count"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


def employers_for_skills(ads: DataFrame, links: DataFrame, skills: list[str]) -> DataFrame:
    """Distinct employers with at least one ad linked to any of ``skills``."""
    if not skills:
        raise ValueError("skills must name at least one skill")
    wanted = links.where(F.col("skill_name").isin(list(skills))).select("job_id")
    qualifying = ads.where(F.col("job_id").isNotNull()).join(wanted, "job_id", "left_semi")
    return qualifying.agg(F.count_distinct("employer_name").alias("employer_count"))


def jobs_by_region(ads: DataFrame) -> DataFrame:
    """Distinct ads per non-null region."""
    counts = ads.where(F.col("region").isNotNull()).groupBy("region").agg(F.count_distinct("job_id").alias("job_count"))
    return counts.orderBy(F.col("job_count").desc(), "region")


def employer_skill_demand(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ads per (employer, skill) pair."""
    rows = ads_inner_skills(ads, links).where(F.col("employer_name").isNotNull())
    return rows.groupBy("employer_name", "skill_name").agg(F.count_distinct("job_id").alias("job_count"))


PROFILE_KEYS = ["employer_name", "city", "region"]


def employer_profile(ads: DataFrame, links: DataFrame, top: int = 3) -> DataFrame:
    """Ads and the ``top`` most requested skills per employer and place.

    A null city or region is a group value of its own.  Skills are ranked by
    distinct ads, then name; the per-group ranking runs over aggregated
    (group, skill) rows, so a group never holds more rows than there are skills.
    """
    groups = ads.where(F.col("employer_name").isNotNull()).select(*PROFILE_KEYS, "job_id")
    counts = groups.groupBy(*PROFILE_KEYS).agg(F.count_distinct("job_id").alias("job_count"))
    group_ads = groups.where(F.col("job_id").isNotNull()).distinct()
    skill_counts = (
        group_ads.join(links.select("job_id", "skill_name"), "job_id", "inner")
        .groupBy(*PROFILE_KEYS, "skill_name")
        .agg(F.count_distinct("job_id").alias("n"))
    )
    rank = Window.partitionBy(*PROFILE_KEYS).orderBy(F.col("n").desc(), "skill_name")
    best = skill_counts.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= top)
    joined = best.groupBy(*PROFILE_KEYS).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("r", "skill_name"))), lambda s: s["skill_name"]), ", "
        ).alias("top_skills")
    )
    cond = None
    for c in PROFILE_KEYS:
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = eq if cond is None else cond & eq
    return counts.alias("a").join(joined.alias("b"), cond, "left").select(
        *[F.col(f"a.{c}").alias(c) for c in PROFILE_KEYS], F.col("a.job_count").alias("job_count"), F.col("b.top_skills")
    )
