"""Laws: results do not depend on partitioning or on repeated responses; ids are gapless."""

import pytest
from pyspark.sql import functions as F

from hirelens.functions.filters import JobFilter
from hirelens.operators import dashboard, history, normalize
from hirelens.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "search_pages")


def test_dedup_independent_of_partitioning(pages):
    assert _same(normalize.dedup_ads(pages), normalize.dedup_ads(pages.repartition(7)))
    assert _same(normalize.dedup_ads(pages), normalize.dedup_ads(pages.orderBy(F.desc("page_id")).coalesce(1)))


def test_repeating_a_response_changes_nothing(pages):
    twice = pages.unionByName(pages.limit(5).withColumn("page_id", F.col("page_id") + 1_000_000))
    assert _same(normalize.dedup_ads(pages), normalize.dedup_ads(twice))
    assert _same(normalize.dedup_skill_links(pages), normalize.dedup_skill_links(twice))


def test_skill_ids_are_one_to_n(pages):
    dim = normalize.skill_dimension(pages)
    n = dim.count()
    stats = dim.agg(F.min("skill_id"), F.max("skill_id"), F.count_distinct("skill_id")).first()
    assert tuple(stats) == (1, n, n)
    ordered = [r.skill_name for r in dim.orderBy("skill_id").collect()]
    assert ordered == sorted(ordered, key=lambda s: s.encode("utf-8"))


def test_number_in_order_many_partitions(spark):
    names = spark.range(0, 5000).select(F.format_string("n%05d", (F.col("id") * 7919) % 5000).alias("name"))
    numbered = normalize.number_in_order(names.repartition(13), "name", "id")
    rows = numbered.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 5001))
    assert [r.name for r in rows] == sorted(r.name for r in rows)


def test_every_hit_is_a_copy_or_a_reject(pages):
    hits = normalize.explode_hits(pages).count()
    copies = normalize.ad_copies(pages).count()
    rejects = normalize.quarantine_rejects(pages).count()
    assert copies + rejects == hits


def test_new_ads_sum_to_dedup_count(pages):
    total = history.new_ads_per_day(pages).agg(F.sum("new_ads")).first()[0]
    assert total == normalize.dedup_ads(pages).count()


@pytest.mark.parametrize("city", [None, "Sundssund"])
@pytest.mark.parametrize("skill_type", [None, "must_have"])
@pytest.mark.parametrize("occupation", [None, "Systemutvecklare"])
def test_filter_combinations_match_sql(spark, data_dir, city, skill_type, occupation):
    import duckdb

    folder = f"{data_dir}/sf0.01"
    ads = read_table(spark, folder, "job_ads")
    links = read_table(spark, folder, "job_ad_skills")
    got = tuple(dashboard.dash_kpis(ads, links, JobFilter(city=city, skill_type=skill_type, occupation=occupation)).first())
    conds = ["TRUE"]
    params = []
    for col, val, side in [("city", city, "a"), ("skill_type", skill_type, "l"), ("occupation", occupation, "a")]:
        if val is not None:
            conds.append(f"{side}.{col} = ?")
            params.append(val)
    sql = f"""
        SELECT count(DISTINCT a.job_id), count(DISTINCT l.skill_id), count(DISTINCT a.employer_name), count(DISTINCT a.city)
        FROM '{folder}/job_ads.parquet' a LEFT JOIN '{folder}/job_ad_skills.parquet' l ON a.job_id = l.job_id
        WHERE {' AND '.join(conds)}"""
    assert got == duckdb.connect().execute(sql, params).fetchone()


def test_bundle_panels_match_single_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ads = read_table(spark, folder, "job_ads")
    links = read_table(spark, folder, "job_ad_skills")
    f = JobFilter(skill_type="must_have")
    bundle = dashboard.dash_bundle(ads, links, f)
    assert _same(bundle.top_skills, dashboard.dash_top_skills(ads, links, f))
    assert _same(bundle.jobs_by_city, dashboard.dash_jobs_by_city(ads, links, f))
    assert bundle.job_ads.count() == dashboard.dash_job_listing(ads, links, f).count()


def test_one_pass_normalization_equals_the_single_operators(pages):
    both = normalize.normalize_all(pages, checkpoint=False)
    assert _same(both.job_ads, normalize.dedup_ads(pages))
    assert _same(both.skill_links, normalize.dedup_skill_links(pages))
    assert _same(both.rejects, normalize.quarantine_rejects(pages))


def test_explode_hits_keeps_positions_and_null_elements(pages):
    exploded = normalize.explode_hits(pages)
    expected = pages.select(F.sum(F.coalesce(F.size("hits"), F.lit(0)))).first()[0]
    assert exploded.count() == expected
    gaps = exploded.groupBy("page_id").agg((F.max("pos") + 1 - F.count(F.lit(1))).alias("gap")).where("gap <> 0")
    assert gaps.count() == 0


def test_version_history_of_a_hot_ad_spanning_partitions(spark):
    import datetime as dt
    import random

    from hirelens.schema import SEARCH_PAGES

    # Made-up fetches for the test: ad 7 fetched 400 times, its title changing,
    # repeating and returning to earlier values; ad 8 fetched a few times.
    rng = random.Random(5)
    start = dt.datetime(2025, 9, 1)
    rows, expected_titles = [], []
    for i in range(400):
        title = rng.choice(["A", "A", "A", "B", "C"])
        expected_titles.append(title)
        hit = {"id": "7", "headline": title}
        rows.append((i, f"job_ads_t_{i:04d}.json", "t", start + dt.timedelta(minutes=i), None, [hit]))
    for i in range(5):
        rows.append((1000 + i, f"job_ads_u_{i:04d}.json", "u", start + dt.timedelta(hours=i), None, [{"id": "8", "headline": "X"}]))
    pages = spark.createDataFrame(rows, SEARCH_PAGES)
    got = sorted(
        (r.job_id, r.version, r.valid_from, r.valid_to, r.is_current, r.title)
        for r in history.ad_version_history(pages, partitions=8).collect()
    )
    versions = []
    for i, title in enumerate(expected_titles):
        if i == 0 or title != expected_titles[i - 1]:
            versions.append((start + dt.timedelta(minutes=i), title))
    expected = [
        (7, n + 1, frm, versions[n + 1][0] if n + 1 < len(versions) else None, n + 1 == len(versions), title)
        for n, (frm, title) in enumerate(versions)
    ] + [(8, 1, start, None, True, "X")]
    assert got == sorted(expected)
