"""Edge cases: broken raw files, exact labels, literal 'All', ties at the cut, one fault per check."""

import json
import os

import pytest
from pyspark.sql import functions as F

from hirelens.functions.filters import JobFilter
from hirelens.operators import dashboard, normalize
from hirelens.schema import JOB_ADS, RESPONSE


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _pages(spark, hits):
    doc = json.dumps({"hits": hits})
    # Made-up response for the test.
    df = spark.createDataFrame([(1, "job_ads_t_20250101_000000.json", "t", doc)], "page_id bigint, source string, term string, doc string")
    parsed = df.select(
        "page_id", "source", "term", F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.from_json("doc", RESPONSE)["hits"].alias("hits"),
    )
    return parsed


def test_labels_are_kept_exactly(spark):
    pages = _pages(spark, [{"id": "1", "must_have": {"skills": [{"label": " "}, {"label": "SQL"}, {"label": "SQL "}, {"label": "sql"}]}}])
    names = sorted(r.skill_name for r in normalize.skill_dimension(pages).collect())
    assert names == [" ", "SQL", "SQL ", "sql"]


def test_null_lists_and_elements_add_nothing(spark):
    pages = _pages(spark, [{"id": "1", "must_have": {"skills": None}}, {"id": "2", "must_have": {"skills": [None, {"label": None}, {"label": ""}]}}, None])
    assert normalize.explode_skills(pages).count() == 0
    assert normalize.dedup_ads(pages).count() == 2
    assert [r.reason for r in normalize.quarantine_rejects(pages).collect()] == ["null_hit"]


def _ads(spark, rows):
    small = spark.createDataFrame(rows, "job_id bigint, city string, employer_name string")
    return small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in JOB_ADS.fields])


def test_city_named_all_is_an_ordinary_value(spark):
    ads = _ads(spark, [(1, "All", "A"), (2, "Sundssund", "B")])
    links = spark.createDataFrame([], "job_id bigint, skill_id bigint, skill_name string, skill_type string")
    assert dashboard.dash_kpis(ads, links, JobFilter(city="All")).first()["total_job_ads"] == 1
    assert dashboard.dash_kpis(ads, links, JobFilter(city="all")).first()["total_job_ads"] == 0
