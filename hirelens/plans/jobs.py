"""One job per question, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the tables as ``<name>.parquet``.  These are the entry points
the command line and schedulers call; the operators they wrap take and
return DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.filters import JobFilter
from hirelens.operators import (
    classifier,
    cleaning,
    communities,
    cube,
    dashboard,
    graph,
    history,
    joins,
    market,
    measures,
    merge,
    normalize,
    quality,
    reports,
    search,
    skill_cues,
    summaries,
    text_mining,
    timeline,
)
from hirelens.plans import pipelines, skill_ids
from hirelens.schema import AD_CONTENT_COLUMNS, JOB_ADS
from hirelens.session import fresh_dir, is_folder, reliable_checkpoint
from hirelens.sources import csv, raw, release, storage
from hirelens.streaming import closings
from hirelens.streaming import jobs as streams
from hirelens.tables import JobTables, read_search_pages, read_table


def _ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_ads")


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_ad_skills")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_search_pages(spark, folder)


# Reports -----------------------------------------------------------------------------------------


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 skill names with the most link rows."""
    return reports.top_skills(_links(spark, folder))


def jobs_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Ad rows per city, largest first."""
    return reports.jobs_by_city(_ads(spark, folder))


def jobs_by_employer(spark: SparkSession, folder: str) -> DataFrame:
    """Ad rows per employer, largest first."""
    return reports.jobs_by_employer(_ads(spark, folder))


def jobs_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Ad rows per occupation, largest first."""
    return reports.jobs_by_occupation(_ads(spark, folder))


def jobs_by_employment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ad rows per employment type, largest first."""
    return reports.jobs_by_employment_type(_ads(spark, folder))


def skill_group_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per core skill group (Python, SQL, Azure, Machine Learning)."""
    return reports.skill_group_demand(_links(spark, folder))


def skill_groups_with_other(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per core skill group plus Other."""
    return reports.skill_groups_with_other(_links(spark, folder))


def skill_group(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill with its core group."""
    return reports.skill_group_table(read_table(spark, folder, "skills"))


# Joins and filters -------------------------------------------------------------------------------


def ads_left_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad with each of its links, keeping ads without links."""
    return joins.ads_left_skills(_ads(spark, folder), _links(spark, folder))


def ads_inner_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad with each of its links, dropping ads without links."""
    return joins.ads_inner_skills(_ads(spark, folder), _links(spark, folder))


def filter_ads(spark: SparkSession, folder: str, city=None, skill_type=None, occupation=None) -> DataFrame:
    """The dashboard's rows under optional city, skill type and occupation filters."""
    return joins.filter_ads(_ads(spark, folder), _links(spark, folder), city, skill_type, occupation)


def extended_filters(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """The dashboard's rows under six optional filters."""
    return joins.extended_filters(_ads(spark, folder), _links(spark, folder), job_filter)


# Dashboard ---------------------------------------------------------------------------------------


def dash_kpis(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard headline counts: ads, skills, employers, cities."""
    return dashboard.dash_kpis(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_top_skills(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: 20 skills in the most distinct ads."""
    return dashboard.dash_top_skills(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_jobs_by_city(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: distinct ads per city."""
    return dashboard.dash_jobs_by_city(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_top_employers(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: 20 employers with the most distinct ads."""
    return dashboard.dash_top_employers(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_jobs_by_occupation(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: distinct ads per occupation."""
    return dashboard.dash_jobs_by_occupation(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_skill_type_split(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: link rows per skill type."""
    return dashboard.dash_skill_type_split(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_job_listing(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Dashboard: distinct listings, newest first."""
    return dashboard.dash_job_listing(_ads(spark, folder), _links(spark, folder), job_filter)


def dash_bundle(spark: SparkSession, folder: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """All seven dashboard panels from one snapshot, stacked as (panel, label, n)."""
    return dashboard.dash_bundle(_ads(spark, folder), _links(spark, folder), job_filter).stacked()


def city_options(spark: SparkSession, folder: str) -> DataFrame:
    """Cities offered by the dashboard's filter."""
    return dashboard.city_options(_ads(spark, folder))


def skill_type_options(spark: SparkSession, folder: str) -> DataFrame:
    """Skill types offered by the dashboard's filter."""
    return dashboard.skill_type_options(_links(spark, folder))


def occupation_options(spark: SparkSession, folder: str) -> DataFrame:
    """Occupations offered by the dashboard's filter."""
    return dashboard.occupation_options(_ads(spark, folder))


def dashboard_per_saved_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts for every saved filter in one batch."""
    return dashboard.dashboard_per_saved_filter(
        read_table(spark, folder, "saved_filters"), _ads(spark, folder), _links(spark, folder)
    )


def top_skills_per_saved_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 skills for every saved filter in one batch."""
    return dashboard.top_skills_per_saved_filter(
        read_table(spark, folder, "saved_filters"), _ads(spark, folder), _links(spark, folder)
    )


def saved_filter_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ads not yet published that match each saved filter."""
    found = normalize.normalize_all(_pages(spark, folder))
    published = _ads(spark, folder).select("job_id").where("job_id is not null").distinct()
    new = reliable_checkpoint(found.job_ads.join(published, "job_id", "left_anti"))
    return dashboard.saved_filter_digest(read_table(spark, folder, "saved_filters"), new, found.skill_links)


# Measures ----------------------------------------------------------------------------------------


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads, employers, cities, occupations and the latest publication."""
    return measures.overview_kpis(_ads(spark, folder))


def ads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per publication day."""
    return measures.ads_by_day(_ads(spark, folder))


def recent_ads(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most recently published ads."""
    return measures.recent_ads(_ads(spark, folder), n)


def skill_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Skill mentions, distinct skills and the most mentioned skill."""
    return measures.skill_kpis(_links(spark, folder), read_table(spark, folder, "skills"))


def skill_type_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Must-have and nice-to-have links per skill."""
    return measures.skill_type_by_skill(_links(spark, folder))


def skills_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per (occupation, skill)."""
    return measures.skills_by_occupation(_ads(spark, folder), _links(spark, folder))


def top_skills_per_occupation(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k skills in the most ads within each occupation."""
    return measures.top_skills_per_occupation(_ads(spark, folder), _links(spark, folder), k)


def market_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Top employer, city and region by distinct ads."""
    return measures.market_leaders(_ads(spark, folder))


# Skills asked about when no selection is given: the two most common core groups' names.
DEFAULT_SELECTED_SKILLS = ["Python", "SQL"]


def employers_for_skills(spark: SparkSession, folder: str, skills: list[str] | None = None) -> DataFrame:
    """Employers with an ad asking for any of the chosen skills."""
    if skills is None:
        skills = DEFAULT_SELECTED_SKILLS
    if not skills:
        raise ValueError("name at least one skill")
    return measures.employers_for_skills(_ads(spark, folder), _links(spark, folder), skills)


def jobs_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per region."""
    return measures.jobs_by_region(_ads(spark, folder))


def employer_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per (employer, skill)."""
    return measures.employer_skill_demand(_ads(spark, folder), _links(spark, folder))


def employer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ads and top three skills per employer and place."""
    return measures.employer_profile(_ads(spark, folder), _links(spark, folder))


# Market analyses ---------------------------------------------------------------------------------


def days_to_deadline_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Days between publication and deadline per occupation."""
    return market.days_to_deadline_stats(_ads(spark, folder))


def approx_deadline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days open per occupation."""
    return market.approx_deadline_quantiles(_ads(spark, folder))


def approx_distinct_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct employers per region."""
    return market.approx_distinct_employers(_ads(spark, folder))


def approx_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Skills holding at least 1% of all links, with their share."""
    return market.approx_top_skills(_links(spark, folder))


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Employer count, top share and concentration index per region."""
    return market.employer_concentration(_ads(spark, folder))


def skill_groups_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads per core skill group within each city."""
    return market.skill_groups_per_city(_ads(spark, folder), _links(spark, folder))


def skill_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly distinct ads per core skill group and their share of the week."""
    return market.skill_demand_trend(_ads(spark, folder), _links(spark, folder))


def skill_lift_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often a skill is asked for in a city than overall."""
    return market.skill_lift_by_city(_ads(spark, folder), _links(spark, folder))


def open_ads_as_of(spark: SparkSession, folder: str, as_of: str = "2025-06-01 00:00:00") -> DataFrame:
    """Distinct ads open for applications at a moment, per occupation."""
    return market.open_ads_as_of(_ads(spark, folder), as_of)


# Integrity ---------------------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row, per table."""
    return quality.check_primary_keys(JobTables.load(spark, folder).as_dict())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns."""
    return quality.check_not_null(JobTables.load(spark, folder).as_dict())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Links pointing to no ad or no skill."""
    return quality.check_foreign_keys(JobTables.load(spark, folder).as_dict())


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text longer than its declared width (UTF-16 units)."""
    return quality.check_lengths(JobTables.load(spark, folder).as_dict())


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts per table; prints the first five rows of each by key."""
    tables = JobTables.load(spark, folder).as_dict()
    for name, rows in quality.preview_tables(tables).items():
        print(name)
        rows.show(truncate=40)
    return quality.profile_tables(tables)


def region_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cities placed in more than one region."""
    return quality.region_city_conflicts(_ads(spark, folder))


def skill_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Skill names differing only in case, outer spaces or Unicode form."""
    return quality.skill_label_variants(read_table(spark, folder, "skills"))


def employer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Employer names differing only in case, outer spaces or Unicode form."""
    return quality.employer_name_variants(_ads(spark, folder))


# Raw responses -----------------------------------------------------------------------------------


def explode_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every response's hits with its position; null elements kept."""
    return normalize.explode_hits(_pages(spark, folder))


def flatten_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hits as fourteen flat text columns with lineage."""
    return normalize.flatten_ads(_pages(spark, folder))


def parse_ad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Both dates of every raw hit, parsed row by row."""
    return normalize.parse_ad_dates(_pages(spark, folder))


def dedup_ads(spark: SparkSession, folder: str) -> DataFrame:
    """One ad per valid id, from its first copy."""
    return normalize.dedup_ads(_pages(spark, folder))


def latest_ad_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One ad per valid id, from its most recently fetched copy."""
    return normalize.latest_ad_versions(_pages(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hits that cannot become ads, with the reason."""
    return normalize.quarantine_rejects(_pages(spark, folder))


def explode_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill label of every copy of every valid ad."""
    return normalize.explode_skills(_pages(spark, folder))


def dedup_skill_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ad, skill name, skill type) links."""
    return normalize.dedup_skill_links(_pages(spark, folder))


def skill_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct skill names numbered 1..n in code-point order."""
    return normalize.skill_dimension(_pages(spark, folder))


def skill_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links with their skill ids."""
    return normalize.skill_bridge(_pages(spark, folder))


def validate_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Defects in the raw responses by kind."""
    return history.validate_raw_pages(_pages(spark, folder))


def ad_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fetch, copies, terms and titles per ad."""
    return history.ad_fetch_history(_pages(spark, folder))


def ad_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Content versions of each ad with the period each was in force."""
    return history.ad_version_history(_pages(spark, folder))


def new_ads_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ads fetched per day and how many were new."""
    return history.new_ads_per_day(_pages(spark, folder))


def term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Responses, hits, distinct and exclusive ads per search term."""
    return history.term_coverage(_pages(spark, folder))


def reconcile_published_ads(spark: SparkSession, folder: str) -> DataFrame:
    """New, unchanged or changed status of each fetched ad against the published ads."""
    return merge.reconcile_published_ads(normalize.dedup_ads(_pages(spark, folder)), _ads(spark, folder))



# Pipelines that write ----------------------------------------------------------------------------
# ``output`` is where the tables are kept; without one they go to a new folder below the
# shared work folder (spark.checkpoint.dir).


def normalize_search_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Normalize every raw response and publish the four tables as one release."""
    return pipelines.normalize_search_pages(spark, _pages(spark, folder), output or fresh_dir(spark, "normalized"))


def upsert_job_ads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge ads from the raw responses into the published ads; returns the published merge."""
    return pipelines.upsert_job_ads(spark, _pages(spark, folder), _ads(spark, folder), output or fresh_dir(spark, "job_ads"))


def upsert_skill_links(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge links from the raw responses into the published links; returns the published merge."""
    return pipelines.upsert_skill_links(spark, _pages(spark, folder), _links(spark, folder), output or fresh_dir(spark, "links"))


def merge_skill_variants(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Republish the skill links with one spelling per skill; returns the published links."""
    return pipelines.merge_skill_variants(spark, _links(spark, folder), output or fresh_dir(spark, "merged-skills"))


def clean_published_ads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Republish the ads with one row per ad, one spelling per name and missing regions filled in."""
    base = output or fresh_dir(spark, "clean-ads")
    return release.publish_if_changed(spark, base, {"job_ads": cleaning.clean_published_ads(_ads(spark, folder))}).tables["job_ads"]


def keep_skill_ids(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Give skills that first appear in the raw responses lasting ids; returns the grown skills table."""
    return skill_ids.keep_skill_ids(spark, _pages(spark, folder), read_table(spark, folder, "skills"), output or fresh_dir(spark, "skill-ids"))


def write_processed_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the three published tables as CSV; returns rows written per table."""
    return csv.write_tables_csv(spark, JobTables.load(spark, folder).as_dict(), output or fresh_dir(spark, "csv"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The ads table written as CSV and read back with its declared schema."""
    path = fresh_dir(spark, "csv") + "/job_ads"
    csv.write_csv(_ads(spark, folder), path)
    return csv.read_csv(spark, path, JOB_ADS)


def publish_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Copy the published tables under ``processed/`` of a storage location."""
    return storage.publish_tables(spark, folder, output or fresh_dir(spark, "storage"))


def land_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw response as a JSON line and return what was landed."""
    path = fresh_dir(spark, "landed")
    raw.land_responses(_pages(spark, folder), path)
    return raw.read_landed(spark, path)


# Streams -----------------------------------------------------------------------------------------


def _pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed responses as a stream, whether the table is one file or a folder of files."""
    table = f"{folder.rstrip('/')}/search_pages.parquet"
    if is_folder(spark, table):
        return streams.read_pages_stream(spark, table)
    return streams.read_pages_stream(spark, folder, glob="search_pages.parquet")


def stream_normalize_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ads normalization over every landed response; return the maintained table."""
    base = fresh_dir(spark, "stream-ads")
    pages = _pages_stream(spark, folder)
    streams.start_ads_stream(pages, f"{base}/out", f"{base}/checkpoint").wait()
    return streams.current_ads(spark, f"{base}/out").select("job_id", *AD_CONTENT_COLUMNS)


def stream_skill_mentions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming mention count over every landed response; return the maintained counts."""
    base = fresh_dir(spark, "stream-mentions")
    pages = _pages_stream(spark, folder)
    streams.start_mentions_stream(pages, f"{base}/out", f"{base}/checkpoint").wait()
    return streams.current_mentions(spark, f"{base}/out")


def track_closed_ads(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Run the stream that finds ads which no search returns any more, over every landed response; return all closings."""
    base = fresh_dir(spark, "stream-closings")
    closings.start_closings_stream(_pages_stream(spark, folder), f"{base}/out", f"{base}/checkpoint", days).wait()
    return closings.current_closings(spark, f"{base}/out")


# Skill graph -------------------------------------------------------------------------------------


def skill_cooccurrence(spark: SparkSession, folder: str, min_ads: int = 5) -> DataFrame:
    """Skill pairs found together in at least min_ads ads."""
    return graph.skill_cooccurrence(_links(spark, folder), min_ads)


def skill_clusters(spark: SparkSession, folder: str, min_ads: int = 20) -> DataFrame:
    """Connected clusters of frequently co-occurring skills."""
    return graph.skill_clusters(_links(spark, folder), min_ads)


def skill_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Skill groups learned from which skills ads ask for together."""
    groups, modularity = communities.skill_communities(_links(spark, folder))
    print(f"skill_communities: modularity {modularity:.6f}")
    return groups


def skill_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of skills in the weighted co-occurrence graph."""
    return graph.skill_centrality(_links(spark, folder))


# Description text --------------------------------------------------------------------------------


def near_duplicate_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ads with nearly identical descriptions."""
    return text_mining.near_duplicate_ads(_ads(spark, folder))


def skills_from_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Known skills named in each ad's description."""
    return text_mining.skills_from_descriptions(_ads(spark, folder), read_table(spark, folder, "skills"))


def complete_skill_links(spark: SparkSession, folder: str) -> DataFrame:
    """Skills that ads ask for only in their text; hold-out precision and recall are printed."""
    found = normalize.normalize_all(_pages(spark, folder))
    links, precision, recall = skill_cues.complete_skill_links(found.job_ads, found.skill_links, read_table(spark, folder, "skills"), F.col("job_id") % 5 == 0)
    print(f"complete_skill_links: hold-out precision {precision:.4f}, recall {recall:.4f}")
    return links


def search_published_ads(spark: SparkSession, folder: str) -> DataFrame:
    """The published ads that match each active search term best."""
    return search.search_ads(read_table(spark, folder, "search_terms"), _ads(spark, folder))


def occupation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict occupations of ads that lack one; the hold-out accuracy is logged and saved with the model."""
    base = fresh_dir(spark, "occupation-model")
    result = classifier.predict_missing_occupations(_ads(spark, folder), f"{base}/model", holdout=(F.col("job_id") % 5 == 0))
    spark.createDataFrame([(result.holdout_accuracy,)], "holdout_accuracy double").write.json(f"{base}/metrics")
    print(f"occupation_classifier: hold-out accuracy {result.holdout_accuracy:.4f} (model at {result.model_path})")
    return result.predictions



# Landed JSON lines -------------------------------------------------------------------------------


def landed_ads(spark: SparkSession, folder: str) -> DataFrame:
    """One ad per valid id normalized from the landed JSON-line responses, first copy wins."""
    return normalize.dedup_ads(raw.landed_as_pages(read_table(spark, folder, "landed_responses")))


def landed_payload_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Defects of the landed JSON-line payloads by kind."""
    return raw.landed_payload_defects(read_table(spark, folder, "landed_responses"))



def repost_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of ads reposted under new ids."""
    return text_mining.repost_chains(_ads(spark, folder))


def salary_type_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Salary-type mix of each occupation."""
    return market.salary_type_by_occupation(_ads(spark, folder))


def occupation_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Ads whose published occupation disagrees with the occupation their title predicts."""
    return classifier.occupation_mismatches(_ads(spark, folder))


def ad_time_open(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupation, days between an ad's first and last fetch."""
    return history.ad_time_open(_pages(spark, folder))


# The market over time ----------------------------------------------------------------------------


def open_ads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ads open for applications on every day, per occupation."""
    return timeline.open_ads_by_day(_ads(spark, folder))


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which an occupation's number of new ads changed lastingly, and by how much."""
    return timeline.demand_shifts(normalize.dedup_ads(_pages(spark, folder)))


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Ads and employers for every combination of place, occupation and employment type, with all subtotals."""
    return cube.market_cube(_ads(spark, folder))


def rolling_market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts per region for the four weeks up to each day, from daily summaries that are written first."""
    path = fresh_dir(spark, "daily-summaries")
    summaries.daily_summaries(_ads(spark, folder), _links(spark, folder)).write.parquet(path)
    return summaries.rolling_market_kpis(spark.read.parquet(path))
