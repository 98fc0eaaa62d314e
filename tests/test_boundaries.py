"""Long graph paths, clock changes, numeric names, tables stored as folders.  All rows are made up."""

import datetime as dt

import pytest

from hirelens.operators import graph, market
from hirelens.plans import jobs


def test_a_long_path_is_one_component(spark):
    edges = spark.range(600).selectExpr("id as src", "id + 1 as dst").union(spark.createDataFrame([(1000, 1001), (1002, 1002)], "src bigint, dst bigint"))
    labels = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert labels == {i: 0 for i in range(601)} | {1000: 1000, 1001: 1000, 1002: 1002}


def test_days_open_across_a_clock_change(spark):
    day = dt.datetime(2025, 3, 30, 2, 30)
    ads = spark.createDataFrame([(1, "cook", day, day + dt.timedelta(days=1))], "job_id bigint, occupation string, publication_date timestamp_ntz, application_deadline timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        assert market.days_to_deadline_stats(ads).first()["avg_days"] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/search_pages.parquet").repartition(2).write.parquet(f"{scratch}/search_pages.parquet")
    assert jobs.stream_skill_mentions_by_day(spark, scratch).count() == jobs.stream_skill_mentions_by_day(spark, source).count() > 0


def test_an_empty_skill_selection_is_refused(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.employers_for_skills(spark, f"{data_dir}/sf0.001", [])
