"""Pairing ads with their skill links, and the dashboard's filtered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelens.functions.filters import JobFilter
from hirelens.schema import AD_COLUMNS

LINK_COLUMNS = ["skill_id", "skill_name", "skill_type"]

# Columns of the dashboard's filtered rows.
FILTERED_COLUMNS = [
    "job_id",
    "title",
    "employer_name",
    "city",
    "region",
    "occupation",
    "publication_date",
    "application_deadline",
    "webpage_url",
    "skill_id",
    "skill_name",
    "skill_type",
]


def ads_left_skills(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Every ad row with each of its links; ads without links keep one row of nulls.

    A null ``job_id`` matches nothing and repeated rows on either side multiply.
    """
    return ads.join(links.select("job_id", *LINK_COLUMNS), "job_id", "left").select(*AD_COLUMNS, *LINK_COLUMNS)


def ads_inner_skills(ads: DataFrame, links: DataFrame) -> DataFrame:
    """Every ad row with each of its links; ads without links are dropped."""
    return ads.join(links.select("job_id", *LINK_COLUMNS), "job_id", "inner").select(*AD_COLUMNS, *LINK_COLUMNS)


def extended_filters(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    """Rows of ``ads_left_skills`` passing the filter, applied after the join.

    Because the filter follows the left join, a skill-type or skill-name
    filter also drops ads without such a link; Catalyst then turns the outer
    join into an inner one and pushes the ad-side equalities into both scans.
    """
    return ads_left_skills(ads, links).where(job_filter.predicate()).select(*FILTERED_COLUMNS)


def filter_ads(
    ads: DataFrame,
    links: DataFrame,
    city: str | None = None,
    skill_type: str | None = None,
    occupation: str | None = None,
) -> DataFrame:
    """The dashboard's filtered rows under optional city, skill type and occupation."""
    return extended_filters(ads, links, JobFilter(city=city, skill_type=skill_type, occupation=occupation))
