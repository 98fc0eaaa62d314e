"""Physical-plan properties that matter at scale: pushdown, pruning, partial limits, no cross joins."""

from hirelens.functions.filters import JobFilter
from hirelens.operators import dashboard, normalize
from hirelens.schema import JOB_ADS
from hirelens.tables import read_search_pages, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_filter_reaches_both_scans(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ads = read_table(spark, folder, "job_ads")
    links = read_table(spark, folder, "job_ad_skills")
    plan = _plan(dashboard.dash_kpis(ads, links, JobFilter(city="Sundssund", skill_type="must_have")))
    assert "EqualTo(city,Sundssund)" in plan
    assert "EqualTo(skill_type,must_have)" in plan
    assert "description" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_first_copy_is_limited_before_the_shuffle(spark, data_dir):
    pages = read_search_pages(spark, f"{data_dir}/sf0.01")
    plan = _plan(normalize.dedup_ads(pages))
    assert plan.count("WindowGroupLimit") == 2


def test_saved_filters_use_no_cross_join(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    df = dashboard.dashboard_per_saved_filter(
        read_table(spark, folder, "saved_filters"), read_table(spark, folder, "job_ads"), read_table(spark, folder, "job_ad_skills")
    )
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_saved_filters_are_compared_in_tasks_of_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(dashboard, "TASK_ROWS", 100)
    ads = spark.range(600).selectExpr("id as job_id", *(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in JOB_ADS.fields[1:]))
    links = spark.range(600).selectExpr("id as job_id", "1L as skill_id", "'SQL' as skill_name", "'must_have' as skill_type")
    assert "REPARTITION_BY_NUM" in (plan := _plan(dashboard._dashboard_rows(ads, links))) and ", 12)" in plan
