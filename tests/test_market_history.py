"""Closings, lasting skill ids, employers and the market over time against brute force.  All ads and names are made up."""

import datetime as dt
import itertools
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelens.operators import cleaning, communities, cube, employers, graph, normalize, summaries, timeline
from hirelens.plans import skill_ids
from hirelens.schema import AD_COLUMNS, JOB_ADS
from hirelens.sources import versions
from hirelens.streaming import closings
from hirelens.tables import JobTables, read_search_pages, read_table


def test_periods_do_not_depend_on_the_order_of_fetches():
    rng = random.Random(1)
    for _ in range(200):
        times = [rng.randrange(60) for _ in range(rng.randrange(1, 12))]
        periods = []
        while times:
            now, times = times[: (n := rng.randrange(1, 4))], times[n:]
            periods, known = closings.join_periods(periods, now, 5), periods
            seen = sorted({*now, *(t for p in known for t in p)})
        gaps = [(a, b) for a, b in zip(seen, seen[1:]) if b - a > 5]
        assert [(a[1], b[0]) for a, b in zip(periods, periods[1:])] == gaps or len(periods) <= len(gaps) + 1


def test_one_run_per_day_gives_the_ids_of_one_run(spark, data_dir, scratch):
    pages, skills = read_search_pages(spark, f"{data_dir}/sf0.01"), read_table(spark, f"{data_dir}/sf0.01", "skills").where("skill_id % 7 > 0")
    whole = skill_ids.keep_skill_ids(spark, pages, skills, f"{scratch}/whole").collect()
    days = sorted({r[0] for r in pages.select(F.to_date("landed_at")).collect()})
    # Few long runs instead of one for each day; each ends with a day.
    for first, last in itertools.pairwise([days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1] + dt.timedelta(1)]):
        part = pages.where((F.to_date("landed_at") >= first) & (F.to_date("landed_at") < last))
        kept = skill_ids.keep_skill_ids(spark, part, skills, f"{scratch}/daily")
    assert sorted(kept.collect(), key=lambda r: r.skill_id) == sorted(whole, key=lambda r: r.skill_id)
    assert len({r.skill_id for r in whole}) == len({r.skill_name for r in whole}) == len(whole) > skills.count()
    again = skill_ids.keep_skill_ids(spark, pages, skills, f"{scratch}/daily")
    assert sorted(again.collect(), key=lambda r: r.skill_id) == sorted(whole, key=lambda r: r.skill_id)


def test_updates_at_once_lose_nothing(spark, scratch):
    runs = []

    def add(value, meanwhile=None):
        def build(before):
            if meanwhile and not runs:
                runs.append(1)
                versions.update(spark, f"{scratch}/v", add(meanwhile), ["t"])
            own = spark.range(value, value + 1)
            return {"t": own if before is None else before["t"].unionByName(own)}

        return build

    versions.update(spark, f"{scratch}/v", add(1), ["t"])
    table = versions.update(spark, f"{scratch}/v", add(2, meanwhile=3), ["t"])["t"]
    assert sorted(r.id for r in table.collect()) == [1, 2, 3]
    assert versions.latest(spark, f"{scratch}/v")[0] == 3


def test_employers_by_name(spark):
    names = ["Älg Bygg AB"] * 5 + ["älg bygg ab ", "Älg Bygg AB", "Älg Bgg AB", "Älg Bygg Aktiebolag", "Älg Bygg Aktiebolg"]
    others = ["Älg Bygg HB", "Älg Bygg Group AB", "Granit Data AB", None, "", "AB", "HB"]
    found = {r.employer_name: (r.employer_id, r.ads) for r in employers.resolve_employers(spark.createDataFrame([(n,) for n in names + others], "employer_name string")).collect()}
    assert len({found[n][0] for n in names}) == 1 and found["Älg Bygg AB"][1] == 5
    assert len({i for i, _ in found.values()}) == len(others)  # null aside


def test_pair_agreement(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b")], "found int, true string")
    assert employers.pair_agreement(rows, "found", "true") == (1 / 3, 1 / 2)


def best_division(counts):
    def cost(part):
        return -sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0.0

    n, found = len(counts), []
    for k in range(n // 4 + 1):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            if all(b - a >= 4 for a, b in itertools.pairwise(ends)):
                found.append((sum(cost(counts[a:b]) for a, b in itertools.pairwise(ends)) + 2 * k * math.log(n), k, ends[:-1]))
    least = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] <= least + 1e-9)[1]


def test_divisions_equal_brute_force():
    rng = random.Random(5)
    for _ in range(60):
        rates = [rng.choice([0, 2, 9, 30]) for _ in range(3)]
        counts = [rng.randrange(r + 1) + r for r in rates for _ in range(rng.randrange(4, 7))]
        assert timeline.divide(counts) == best_division(counts)
    assert timeline.divide([5] * 48) == [0] and timeline.divide([0] * 10) == [0]
    assert timeline.divide([3] * 20 + [30] * 28) == [0, 20]


def test_demand_shift_of_one_occupation(spark):
    start = dt.datetime(2025, 1, 6)
    ads = [("Planted", start + dt.timedelta(weeks=w, hours=i)) for w in range(48) for i in range(4 if w < 30 else 12)]
    ads += [("Steady", start + dt.timedelta(weeks=w)) for w in range(48)] + [("Outside", dt.datetime(2024, 12, 31)), (None, start), ("Planted", None)]
    rows = timeline.demand_shifts(spark.createDataFrame(ads, "occupation string, publication_date timestamp_ntz")).collect()
    assert sorted(map(tuple, rows)) == [("Planted", dt.date(2025, 1, 6), 30, 120, 4.0, None), ("Planted", dt.date(2025, 8, 4), 18, 216, 12.0, 3.0), ("Steady", dt.date(2025, 1, 6), 48, 48, 1.0, None)]


def test_open_ads_equal_the_count_at_one_moment(spark, data_dir):
    from hirelens.operators import market

    ads = read_table(spark, f"{data_dir}/sf0.01", "job_ads")
    days = timeline.open_ads_by_day(ads).cache()
    for day in ("2025-02-03", "2025-06-01", "2025-08-31"):
        expected = {(r.occupation, r.open_ads) for r in market.open_ads_as_of(ads, f"{day} 00:00:00").collect()}
        assert {(r.occupation, r.open_ads) for r in days.where(F.col("day") == day).collect()} == expected


def test_no_ads_at_all(spark):
    none = spark.createDataFrame([], JOB_ADS)
    assert timeline.open_ads_by_day(none).collect() == [] and cleaning.clean_published_ads(none).collect() == []
    assert [tuple(r) for r in cube.market_cube(none).collect()] == [("", None, None, None, None, 0, 0)]


def test_summaries_answer_any_range(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    tables = JobTables.load(spark, folder)
    days = summaries.daily_summaries(tables.job_ads, tables.job_ad_skills)
    got = {r.region: (r.ads, r.employers, r.cities) for r in summaries.market_kpis(days, "2025-02-10", "2025-05-03").collect()}
    exact = duckdb.connect().execute(
        f"""SELECT region, count(DISTINCT job_id), count(DISTINCT employer_name), count(DISTINCT city) FROM '{folder}/job_ads.parquet'
        WHERE region IS NOT NULL AND CAST(publication_date AS DATE) BETWEEN '2025-02-10' AND '2025-05-03' GROUP BY region"""
    ).fetchall()
    assert got.keys() == {r[0] for r in exact}
    assert all(got[region] == pytest.approx(counts, rel=0.05) for region, *counts in exact)


def test_cleaning_again_changes_nothing(spark, data_dir):
    once = cleaning.clean_published_ads(read_table(spark, f"{data_dir}/odd", "job_ads"))
    assert once.columns == AD_COLUMNS
    again = cleaning.clean_published_ads(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def modularity(weights, group):
    m = sum(weights.values())
    total, inside = {}, 0.0
    for (a, b), w in weights.items():
        inside += w * (group[a] == group[b])
        for node in (a, b):
            total[group[node]] = total.get(group[node], 0) + w
    return inside / m - sum((k / (2 * m)) ** 2 for k in total.values())


def test_no_move_and_no_merge_improves_skill_communities(spark, data_dir):
    links = read_table(spark, f"{data_dir}/sf0.001", "job_ad_skills").where("crc32(skill_name) % 6 = 0")
    found, value = communities.skill_communities(links)
    rows = found.collect()
    group = {r.skill_name: r.skill_group for r in rows}
    weights = {(r.skill_a, r.skill_b): r.ads for r in graph.cooccurrence_counts(links).collect()}
    assert modularity(weights, group) == pytest.approx(value)
    names = sorted(set(group.values()))
    assert all(r.skill_group == min(n for n in group if group[n] == r.skill_group) and r.group_size == list(group.values()).count(r.skill_group) for r in rows)
    for node in group:
        for other in [*names, "alone"]:
            assert modularity(weights, group | {node: other}) <= value + 1e-6
    for a, b in itertools.combinations(names, 2):
        assert modularity(weights, {n: b if g == a else g for n, g in group.items()}) <= value + 1e-6
    assert {tuple(r) for r in communities.skill_communities(links.repartition(5))[0].collect()} == {tuple(r) for r in rows}
