"""Pipelines that write: normalizing raw responses, exporting, publishing and merging.

Each takes its inputs as DataFrames or paths and an explicit output location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.filters import JobFilter
from hirelens.operators import dashboard, merge, normalize, quality, reports
from hirelens.schema import AD_COLUMNS
from hirelens.session import reliable_checkpoint
from hirelens.sources import ingest, jdbc, raw, release, storage


def normalize_search_pages(spark: SparkSession, pages: DataFrame, base: str) -> DataFrame:
    """Normalize all raw responses and publish ads, skills, links and rejects as one release.

    The raw responses are decoded once; skill ids are numbered from a
    checkpointed copy of the names, so the skills table and the links always
    agree.
    The tables are written once to an unpublished run folder and must pass
    the key and reference checks there before ``CURRENT`` moves; a rerun on
    the same input publishes nothing new.  With no
    valid hit at all nothing is written and no rows are returned.  Returns
    ``(table_name, row_count)`` of the published tables.
    """
    normalized = normalize.normalize_all(pages)
    links = normalized.skill_links
    # Numbered from a checkpointed copy of the names, so every use sees the same ids.
    skills = normalize.skill_dimension_from_links(links)
    tables = {
        "job_ads": normalized.job_ads,
        "skills": skills,
        "job_ad_skills": normalize.attach_skill_ids(links, skills),
        "rejects": normalized.rejects,
    }

    def keys_and_references_hold(written: dict[str, DataFrame]) -> None:
        checks = quality.check_primary_keys(written).unionByName(quality.check_foreign_keys(written))
        failed = checks.where(F.col("violations") > 0).collect()
        if failed:
            raise ValueError(
                "release not published; " + ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in failed)
            )

    published = release.publish_if_changed(spark, base, tables, check=keys_and_references_hold, require_rows="job_ads")
    return spark.createDataFrame(list(published.row_counts.items()), "table_name string, row_count bigint")


def upsert_job_ads(spark: SparkSession, pages: DataFrame, published: DataFrame, base: str) -> DataFrame:
    """Merge new ads into the published ads and publish the result as a new release.

    Rerunning with the same inputs finds the same rows already published and
    writes nothing.  Returns the merged table as published.
    """
    merged = merge.upsert_job_ads(normalize.dedup_ads(pages), published).select(*AD_COLUMNS)
    return release.publish_if_changed(spark, base, {"job_ads": merged}).tables["job_ads"]


def upsert_skill_links(spark: SparkSession, pages: DataFrame, published_links: DataFrame, base: str) -> DataFrame:
    """Merge new links into the published links, renumber the skills, publish both together.

    Skill ids come from a checkpointed copy of the names, so both tables agree;
    a rerun on the same input publishes nothing new.
    """
    new_links = normalize.dedup_skill_links(pages)
    refreshed = normalize.dedup_ads(pages).select("job_id")
    links, skills = merge.upsert_skill_links(new_links, refreshed, published_links)
    return release.publish_if_changed(spark, base, {"skills": skills, "job_ad_skills": links}).tables["job_ad_skills"]


def merge_skill_variants(spark: SparkSession, published_links: DataFrame, base: str) -> DataFrame:
    """Republish the links with one spelling per skill, together with the renumbered skills."""
    links = reliable_checkpoint(merge.merge_skill_variants(published_links))
    skills = normalize.skill_dimension_from_links(links.where(F.col("skill_name").isNotNull()))
    merged = links.join(skills, "skill_name", "left").select("job_id", "skill_id", "skill_name", "skill_type")
    return release.publish_if_changed(spark, base, {"skills": skills, "job_ad_skills": merged}).tables["job_ad_skills"]


def raw_files_to_dashboard(spark: SparkSession, raw_folder: str, base: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Build the tables from a folder of response files at ``base`` and return the dashboard over them.

    Reads every ``job_ads_*.json`` file; a malformed one stops the run and the
    tables released before stay in force.  Without any valid hit nothing is
    written and the result is empty.
    """
    written = normalize_search_pages(spark, raw.raw_files_as_pages(spark, raw_folder), base)
    if written.isEmpty():
        return spark.createDataFrame([], "panel string, label string, n bigint")
    tables = release.read_release(spark, base, ["job_ads", "job_ad_skills"])
    return dashboard.dash_bundle(tables["job_ads"], tables["job_ad_skills"], job_filter).stacked()


REPORTS = {
    "top_skills": reports.top_skills,
    "jobs_by_city": reports.jobs_by_city,
    "jobs_by_employer": reports.jobs_by_employer,
    "jobs_by_occupation": reports.jobs_by_occupation,
    "jobs_by_employment_type": reports.jobs_by_employment_type,
    "skill_group_demand": reports.skill_group_demand,
}
LINK_REPORTS = ["top_skills", "skill_group_demand"]


def search_to_reports(
    spark: SparkSession, terms: DataFrame, service: str, base: str, url: str, fetched_at: str, properties: dict[str, str] | None = None, **options: str
) -> DataFrame:
    """Search for all active terms, build and publish the tables, load the database and return its reports.

    Responses are landed below ``<base>/landing``, the tables published under
    ``<base>/processed`` and loaded into the database at ``url``, from which the
    reports are computed: ``report``, ``label``, ``job_count``.  Any failing step raises.
    Without any ad nothing is published or loaded and the result is empty.
    ``options`` go to the ``job_search`` source.
    """
    found = ingest.fetch_pages(spark, terms, service, f"{base.rstrip('/')}/landing", fetched_at, **options)
    # One response per term again, with its ads in the order of the search; its length is the term's limit at most.
    hits = F.sort_array(F.collect_list(F.struct("hit_rank", "hit")))["hit"]
    stamp = F.lit(fetched_at).cast("timestamp_ntz")
    source = F.concat(F.lit("job_ads_"), raw.term_slug(F.col("term")), F.lit("_"), raw.run_stamp(stamp), F.lit(".json"))
    responses = found.groupBy("term_id").agg(hits.alias("hits")).join(terms.select("term_id", "term"), "term_id")
    pages = responses.select(F.col("term_id").alias("page_id"), source.alias("source"), "term", stamp.alias("fetched_at"), stamp.alias("landed_at"), "hits")
    if normalize_search_pages(spark, pages, f"{base.rstrip('/')}/tables").isEmpty():
        return spark.createDataFrame([], "report string, label string, job_count bigint")
    tables = release.read_release(spark, f"{base.rstrip('/')}/tables", storage.PUBLISHED_TABLES)
    storage.write_published(tables, base)
    jdbc.load_tables_jdbc(spark, tables, url, properties)
    ads, links = (spark.read.jdbc(url, name, properties=dict(properties or {})) for name in ("job_ads", "job_ad_skills"))
    rows = None
    for name, report in REPORTS.items():
        counts = report(links if name in LINK_REPORTS else ads)
        own = counts.select(F.lit(name).alias("report"), F.col(counts.columns[0]).alias("label"), F.col("job_count").cast("bigint").alias("job_count"))
        rows = own if rows is None else rows.unionByName(own)
    return rows
