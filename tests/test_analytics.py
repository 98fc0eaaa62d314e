"""Graph, text and model jobs checked against brute-force computations in plain Python."""

import re
import unicodedata
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelens.operators import classifier, graph, market, normalize, skill_cues, text_mining
from hirelens.tables import read_search_pages, read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _cooccurrence(folder):
    rows = duckdb.connect().sql(
        f"SELECT DISTINCT job_id, skill_name FROM '{folder}/job_ad_skills.parquet' WHERE job_id IS NOT NULL"
    ).fetchall()
    per_ad = defaultdict(set)
    for job_id, name in rows:
        per_ad[job_id].add(name)
    weights = defaultdict(int)
    for names in per_ad.values():
        for a, b in combinations(sorted(names, key=lambda s: s.encode()), 2):
            weights[(a, b)] += 1
    return weights


def test_clusters_match_union_find(spark, folder):
    weights = _cooccurrence(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), w in weights.items():
        if w >= 20:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    expected = {}
    for members in comps.values():
        label = min(members, key=lambda s: s.encode())
        for m in members:
            expected[m] = (label, len(members))
    got = {r.skill_name: (r.cluster, r.cluster_size) for r in graph.skill_clusters(read_table(spark, folder, "job_ad_skills")).collect()}
    assert got == expected


def test_centrality_matches_power_iteration(spark, folder):
    weights = _cooccurrence(folder)
    nbrs = defaultdict(dict)
    for (a, b), w in weights.items():
        nbrs[a][b] = w
        nbrs[b][a] = w
    nodes = list(nbrs)
    n = len(nodes)
    score = {v: 1.0 / n for v in nodes}
    out = {u: sum(nbrs[u].values()) for u in nodes}
    for _ in range(500):
        new = {v: 0.15 / n for v in nodes}
        for u in nodes:
            for v, w in nbrs[u].items():
                new[v] += 0.85 * score[u] * w / out[u]
        score = new
    got = {r.skill_name: r.score for r in graph.skill_centrality(read_table(spark, folder, "job_ad_skills")).collect()}
    assert set(got) == set(score)
    assert max(abs(got[v] - score[v]) / score[v] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


WORD = re.compile(r"[^\W_]+")


def _shingle_sets(folder):
    rows = duckdb.connect().sql(
        f"SELECT job_id, description FROM '{folder}/job_ads.parquet' WHERE job_id IS NOT NULL AND description IS NOT NULL"
    ).fetchall()
    sets = defaultdict(list)
    for job_id, text in rows:
        words = WORD.findall(text.lower())
        if len(words) >= 50:
            sets[job_id].append({" ".join(words[i : i + 5]) for i in range(len(words) - 4)})
    return sets


def test_near_duplicates_recall_and_precision(spark, folder):
    sets = _shingle_sets(folder)
    truth = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            best = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
            if best >= 0.8:
                truth[(a, b)] = best
    got = {(r.job_id_a, r.job_id_b): r.similarity for r in text_mining.near_duplicate_ads(read_table(spark, folder, "job_ads")).collect()}
    assert truth, "the data should hold near duplicates"
    found = [p for p in truth if p in got]
    assert len(found) >= 0.95 * len(truth)
    for pair, sim in got.items():
        a, b = pair
        true_sim = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        assert true_sim >= 0.7 and abs(true_sim - sim) <= 0.05


def test_skills_from_descriptions_brute_force(spark, folder):
    skills = duckdb.connect().sql(f"SELECT skill_id, skill_name FROM '{folder}/skills.parquet'").fetchall()
    docs = duckdb.connect().sql(
        f"SELECT job_id, description FROM '{folder}/job_ads.parquet' WHERE job_id IS NOT NULL AND description IS NOT NULL"
    ).fetchall()
    expected = set()
    for job_id, text in docs:
        low = text.lower()
        for skill_id, name in skills:
            key = name.strip().lower()
            if len(name.strip()) < 2:
                continue
            start = low.find(key)
            while start != -1:
                end = start + len(key)
                if (start == 0 or not low[start - 1].isalnum()) and (end == len(low) or not low[end].isalnum()):
                    expected.add((job_id, skill_id, name))
                    break
                start = low.find(key, start + 1)
    got = text_mining.skills_from_descriptions(read_table(spark, folder, "job_ads"), read_table(spark, folder, "skills"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected


def test_skills_from_descriptions_with_marks(spark):
    # Made-up names that begin, end or consist of marks, or hold the pattern language's own quotes.
    names = ["C++", ".NET", "++", "\tGo\u00a0", "C", r"a\E.b", "Node.js", "R&D", "  "]
    skills = spark.createDataFrame(list(enumerate(names)), "skill_id int, skill_name string")
    texts = ["Vi kan c++ och ASP.NET", "node.js/.net", "go, R&D", "++ är bra", r"A\e.B eller node-js", "Gott om c", None, ""]
    ads = spark.createDataFrame(list(enumerate(texts)), "job_id bigint, description string")
    got = {(r.job_id, r.skill_id) for r in text_mining.skills_from_descriptions(ads, skills).collect()}
    assert got == {(0, 0), (1, 1), (1, 6), (2, 3), (2, 7), (3, 2), (4, 5)}


def test_completed_links_are_new_and_right(spark, folder):
    found = normalize.normalize_all(read_search_pages(spark, folder))
    links, precision, recall = skill_cues.complete_skill_links(found.job_ads, found.skill_links, read_table(spark, folder, "skills"), F.col("job_id") % 5 == 0)
    assert precision >= 0.9 and recall >= 0.9
    key = lambda r: (r.job_id, unicodedata.normalize("NFC", r.skill_name).strip().lower(), r.skill_type)
    new = [key(r) for r in links.collect()]
    assert new and len(new) == len(set(new))
    assert not set(new) & {key(r) for r in found.skill_links.collect()}


def test_occupation_classifier_holdout(spark, folder):
    ads = read_table(spark, folder, "job_ads")
    assert classifier.holdout_accuracy(ads, F.col("job_id") % 5 == 0) >= 0.85


def test_occupation_predictions(spark, folder, scratch):
    ads = read_table(spark, folder, "job_ads")
    result = classifier.predict_missing_occupations(ads, f"{scratch}/model")
    labels = {r.occupation for r in ads.select("occupation").distinct().collect() if r.occupation}
    preds = result.predictions.collect()
    expected = ads.where("job_id IS NOT NULL AND title IS NOT NULL AND occupation IS NULL").select("job_id").distinct().count()
    assert len(preds) == expected
    assert all(p.predicted_occupation in labels for p in preds)


def test_approximations_within_bounds(spark, folder):
    ads = read_table(spark, folder, "job_ads")
    links = read_table(spark, folder, "job_ad_skills")
    est = {r.region: r.employers_estimate for r in market.approx_distinct_employers(ads).collect()}
    exact = dict(
        duckdb.connect().sql(
            f"SELECT region, count(DISTINCT employer_name) FROM '{folder}/job_ads.parquet' "
            "WHERE region IS NOT NULL AND employer_name IS NOT NULL GROUP BY region"
        ).fetchall()
    )
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    shares = dict(duckdb.connect().sql(f"SELECT skill_name, count(*) / sum(count(*)) OVER () FROM '{folder}/job_ad_skills.parquet' GROUP BY 1").fetchall())
    got = {r.skill_name: r.est_share for r in market.approx_top_skills(links).collect()}
    assert {k for k, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[k] >= 0.005 and abs(v - shares[k]) <= 0.05 * shares[k] for k, v in got.items())
    q = market.approx_deadline_quantiles(ads).collect()
    days = defaultdict(list)
    for occ, d in duckdb.connect().sql(
        f"SELECT occupation, (epoch_us(application_deadline) - epoch_us(publication_date)) / 86400e6 FROM '{folder}/job_ads.parquet' "
        "WHERE occupation IS NOT NULL AND publication_date IS NOT NULL AND application_deadline IS NOT NULL"
    ).fetchall():
        if d >= 0:
            days[occ].append(d)
    for r in q:
        values = sorted(days[r.occupation])
        assert r.ads == len(values)
        for qv, got_v in [(0.5, r.p50_days), (0.9, r.p90_days)]:
            import math

            rank = math.ceil(qv * len(values))
            exact_v = values[max(rank - 1, 0)]
            lo = values[max(0, math.floor(rank - 1 - 0.01 * len(values)))]
            hi = values[min(len(values) - 1, math.ceil(rank - 1 + 0.01 * len(values)))]
            assert lo <= got_v <= hi or abs(got_v - exact_v) <= 0.05 * abs(exact_v)


def test_repost_chains_brute_force(spark, folder):
    ads = read_table(spark, folder, "job_ads")
    pairs = [(r.job_id_a, r.job_id_b) for r in text_mining.near_duplicate_ads(ads).collect()]
    keys = defaultdict(set)
    for job_id, employer, title in duckdb.connect().sql(
        f"SELECT DISTINCT job_id, employer_name, title FROM '{folder}/job_ads.parquet' "
        "WHERE job_id IS NOT NULL AND employer_name IS NOT NULL AND title IS NOT NULL"
    ).fetchall():
        keys[job_id].add((employer, title))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if keys[a] & keys[b]:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected = defaultdict(set)
    for n in parent:
        expected[find(n)].add(n)
    got = defaultdict(set)
    lengths = {}
    for r in text_mining.repost_chains(ads).collect():
        got[r.chain_id].add(r.job_id)
        lengths[r.chain_id] = r.chain_length
    assert {k: v for k, v in expected.items()} == dict(got)
    assert all(lengths[k] == len(v) for k, v in got.items())


def test_occupation_mismatch_flags_injected_wrong_labels(spark, folder):
    ads = read_table(spark, folder, "job_ads")
    # Deliberately wrong labels, made up for the test: developer titles marked as nurses.
    victims = [
        r.job_id
        for r in ads.where("title = 'Systemutvecklare' AND occupation = 'Systemutvecklare'").select("job_id").distinct().limit(3).collect()
    ]
    assert victims
    corrupted = ads.withColumn(
        "occupation", F.when(F.col("job_id").isin(victims), F.lit("Sjuksköterska")).otherwise(F.col("occupation"))
    )
    flagged = classifier.occupation_mismatches(corrupted).collect()
    labels = {r.occupation for r in corrupted.select("occupation").distinct().collect()}
    assert {r.job_id for r in flagged} >= set(victims)
    assert all(r.predicted_occupation != r.occupation and r.predicted_occupation in labels for r in flagged)
    labelled = corrupted.where("job_id IS NOT NULL AND title IS NOT NULL AND occupation IS NOT NULL").count()
    assert len(flagged) < 0.2 * labelled
