"""Reports and measures over a few made-up ads, with every expected row written out: ties, nulls and repeated ads included."""

import datetime as dt

import pytest

from hirelens.functions.filters import JobFilter
from hirelens.operators import dashboard, joins, measures, merge
from hirelens.schema import AD_COLUMNS, JOB_AD_SKILLS, JOB_ADS, SKILLS

TEN, EIGHT, DAY_BEFORE = dt.datetime(2025, 3, 2, 10), dt.datetime(2025, 3, 2, 8), dt.datetime(2025, 3, 1)
ADS = [
    # job_id, title, employer_name, city, region, occupation, publication_date, employment_type
    (1, "A1", "Beta", "Lund", "Skåne", "Dev", TEN, "Full"),
    (2, "A2", "Alfa", "Lund", "Skåne", "Dev", EIGHT, "Full"),
    (2, "A2 old", "Alfa", "Malmö", "Skåne", "Dev", DAY_BEFORE, "Part"),
    (3, "A3", "Alfa", None, None, "Nurse", None, None),
    (None, "A4", "Beta", "Umeå", None, None, TEN, "Part"),
]
LINKS = [
    (1, 1, "SQL", "must_have"),
    (1, 1, "SQL", "nice_to_have"),
    (1, 2, "Python", "must_have"),
    (2, 2, "Python", "must_have"),
    (2, 3, "Bus", "nice_to_have"),
    (3, 1, "SQL", None),
    (9, 3, "Bus", "must_have"),
]


@pytest.fixture(scope="module")
def ads(spark):
    names = ["job_id", "title", "employer_name", "city", "region", "occupation", "publication_date", "employment_type"]
    return spark.createDataFrame([tuple(dict(zip(names, ad)).get(c) for c in AD_COLUMNS) for ad in ADS], JOB_ADS)


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(LINKS, JOB_AD_SKILLS)


@pytest.fixture(scope="module")
def skills(spark):
    return spark.createDataFrame([(1, "SQL"), (2, "Python"), (3, "Bus")], SKILLS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dashboard_counts_distinct_ads(ads, links):
    assert rows(dashboard.dash_top_employers(ads, links)) == [("Alfa", 2), ("Beta", 1)]
    assert rows(dashboard.dash_jobs_by_occupation(ads, links)) == [("Dev", 2), ("Nurse", 1)]
    assert rows(dashboard.city_options(ads)) == [("Lund",), ("Malmö",), ("Umeå",)]
    assert rows(dashboard.skill_type_options(links)) == [("must_have",), ("nice_to_have",)]
    assert rows(dashboard.occupation_options(ads)) == [("Dev",), ("Nurse",)]


def test_skill_measures(ads, links, skills):
    assert rows(measures.skill_kpis(links, skills)) == [(7, 3, "SQL")]
    assert rows(measures.skill_type_by_skill(links)) == [("Bus", 1, 1), ("Python", 2, 0), ("SQL", 1, 1)]
    assert sorted(rows(measures.top_skills_per_occupation(ads, links, 1))) == [("Dev", 1, "Python", 2), ("Nurse", 1, "SQL", 1)]


def test_employer_measures(ads, links):
    assert rows(measures.employers_for_skills(ads, links, ["SQL"])) == [(2,)]
    assert rows(measures.employers_for_skills(ads, links, ["Bus", "none"])) == [(1,)]
    assert sorted(rows(measures.employer_skill_demand(ads, links))) == [("Alfa", "Bus", 1), ("Alfa", "Python", 1), ("Alfa", "SQL", 1), ("Beta", "Python", 1), ("Beta", "SQL", 1)]
    assert sorted(rows(measures.employer_profile(ads, links)), key=str) == [
        ("Alfa", "Lund", "Skåne", 1, "Bus, Python"),
        ("Alfa", "Malmö", "Skåne", 1, "Bus, Python"),
        ("Alfa", None, None, 1, "SQL"),
        ("Beta", "Lund", "Skåne", 1, "Python, SQL"),
        ("Beta", "Umeå", None, 0, None),
    ]


def test_filters_apply_to_joined_rows(spark, ads, links):
    assert sorted(r.job_id for r in joins.extended_filters(ads, links, JobFilter(city="Lund", skill_name="Python")).collect()) == [1, 2]
    assert rows(joins.extended_filters(ads, links, JobFilter(region="Skåne", employer_name="Alfa", skill_name="SQL"))) == []
    chosen = [(1, None), (2, "Lund"), (3, "nowhere")]
    saved = spark.createDataFrame([(i, city, None, None, None, None, None) for i, city in chosen], "filter_id bigint, city string, skill_type string, occupation string, region string, employer_name string, skill_name string")
    assert rows(dashboard.top_skills_per_saved_filter(saved, ads, links)) == [
        (1, 1, "Python", 2), (1, 2, "SQL", 2), (1, 3, "Bus", 1), (2, 1, "Python", 2), (2, 2, "Bus", 1), (2, 3, "SQL", 1),
    ]
    assert rows(dashboard.dashboard_per_saved_filter(saved, ads, links)) == [(1, 3, 3, 2, 3), (2, 2, 3, 2, 1), (3, 0, 0, 0, 0)]


def test_skill_variants_take_the_usual_spelling(spark):
    links = spark.createDataFrame([(1, 1, "sql ", "must_have"), (1, 2, "SQL", "must_have"), (2, 2, "SQL", None), (3, 3, "å", "must_have"), (4, 4, "å", "must_have"), (5, 5, None, None)], JOB_AD_SKILLS)
    merged = rows(merge.merge_skill_variants(links))
    assert sorted(merged, key=str) == [(1, "SQL", "must_have"), (2, "SQL", None), (3, "å", "must_have"), (4, "å", "must_have"), (5, None, None)]
