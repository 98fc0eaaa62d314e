"""Merging ads and links normalized from new responses into the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import variant_key
from hirelens.operators.normalize import number_in_order
from hirelens.schema import AD_COLUMNS, AD_CONTENT_COLUMNS
from hirelens.session import reliable_checkpoint


def _content_digest():
    # Timestamps as full-precision text; null fields drop out of the JSON and
    # field names keep values of different columns apart, so equal digests
    # mean equal contents (null equal to null).
    content = F.struct(*[F.col(c).cast("string").alias(c) for c in AD_CONTENT_COLUMNS])
    return F.sha2(F.to_json(content), 256)


def reconcile_published_ads(new_ads: DataFrame, published: DataFrame) -> DataFrame:
    """Status of each new ad against the published rows: new, unchanged or changed.

    The published side is first reduced to one row per (job_id, content) with
    its row count, so an id with many repeated published rows still joins as
    a handful of rows.
    """
    pub = (
        published.where(F.col("job_id").isNotNull())
        .select("job_id", _content_digest().alias("p_digest"))
        .groupBy("job_id", "p_digest")
        .agg(F.count(F.lit(1)).alias("p_rows"))
    )
    fresh = new_ads.select("job_id", _content_digest().alias("digest"))
    paired = fresh.join(pub, "job_id", "left")
    per_ad = paired.groupBy("job_id").agg(
        F.coalesce(F.sum("p_rows"), F.lit(0)).alias("published_rows"),
        F.max(F.col("p_digest") == F.col("digest")).alias("_any_same"),
    )
    status = (
        F.when(F.col("published_rows") == 0, F.lit("new"))
        .when(F.col("_any_same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_ad.select("job_id", status.alias("status"), F.col("published_rows").cast("bigint"))


def upsert_job_ads(new_ads: DataFrame, published: DataFrame) -> DataFrame:
    """New ads once each, plus published rows whose job_id is not among them.

    Published rows with a null job_id are kept; merging the same new ads
    again gives the same rows.
    """
    kept = published.join(new_ads.select("job_id"), "job_id", "left_anti")
    return new_ads.select(*AD_COLUMNS).unionByName(kept.select(*AD_COLUMNS))


def upsert_skill_links(new_links: DataFrame, refreshed_ids: DataFrame, published_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new links, replacing links of refreshed ads, and renumber the skills.

    Returns ``(links, skills)``; ``skill_id`` is the 1-based code-point rank of
    the name among the merged links' distinct names.
    """
    kept = published_links.join(refreshed_ids.select("job_id").distinct(), "job_id", "left_anti")
    merged = (
        kept.select("job_id", "skill_name", "skill_type")
        .unionByName(new_links.select("job_id", "skill_name", "skill_type"))
        .distinct()
    )
    skills = number_in_order(merged.select("skill_name").distinct(), "skill_name", "skill_id")
    links = merged.join(skills, "skill_name").select("job_id", "skill_id", "skill_name", "skill_type")
    return links, skills


def merge_skill_variants(links: DataFrame) -> DataFrame:
    """Distinct ``(job_id, skill_name, skill_type)`` with one spelling per skill.

    Names that differ only in case, outer white space or Unicode form take the
    spelling with the most link rows, the smallest of equally frequent ones.
    Links without a name keep none.
    """
    spelled = links.where(F.col("skill_name").isNotNull()).groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
    keyed = reliable_checkpoint(spelled.withColumn("key", variant_key(F.col("skill_name"))))
    chosen = keyed.groupBy("key").agg(F.min(F.struct(-F.col("n"), "skill_name"))["skill_name"].alias("chosen"))
    renamed = keyed.join(chosen, "key").select("skill_name", "chosen")
    return links.join(renamed, "skill_name", "left").select("job_id", F.col("chosen").alias("skill_name"), "skill_type").distinct()
