"""CSV, storage, landing, fetching and JDBC round trips."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from hirelens.operators import normalize
from hirelens.schema import JOB_ADS
from hirelens.sources import csv
from hirelens.tables import JobTables

# Made-up text values for the test, chosen to break naive CSV handling.
AWKWARD = [
    "comma, inside",
    'a "quoted" word',
    "line\nbreak",
    "windows\r\nbreak",
    "trailing backslash\\",
    "  outer spaces  ",
    "Växjö",
    "NA",
    "null",
    "None",
    "",
    None,
]


def _ads_with_text(spark):
    rows = [
        (i, text, "Acme AB", dt.datetime(2025, 1, 2, 3, 4, 5, 123456) if i % 2 else None)
        for i, text in enumerate(AWKWARD)
    ]
    small = spark.createDataFrame(rows, "job_id bigint, title string, employer_name string, publication_date timestamp_ntz")
    return small.select(
        *[
            F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in JOB_ADS.fields
        ]
    )


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    ads = _ads_with_text(spark)
    written = csv.write_csv(ads, f"{scratch}/job_ads")
    assert written == len(AWKWARD)
    back = csv.read_csv(spark, f"{scratch}/job_ads", JOB_ADS)
    expected = {(r.job_id, r.title or None, r.publication_date) for r in ads.collect()}
    assert {(r.job_id, r.title, r.publication_date) for r in back.collect()} == expected


def test_write_tables_csv_counts(spark, data_dir, scratch):
    tables = JobTables.load(spark, f"{data_dir}/sf0.001").as_dict()
    counts = {r.table_name: r.row_count for r in csv.write_tables_csv(spark, tables, scratch).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def _clean_tables(spark):
    ads = _ads_with_text(spark).where(F.col("job_id") < 5)
    skills = spark.createDataFrame([(1, "Python"), (2, "SQL")], "skill_id bigint, skill_name string")
    links = spark.createDataFrame(
        [(0, 1, "Python", "must_have"), (1, 2, "SQL", "nice_to_have")], "job_id bigint, skill_id bigint, skill_name string, skill_type string"
    )
    return {"job_ads": ads, "skills": skills, "job_ad_skills": links}


def test_landed_ads_match_python_parsing(spark, data_dir):
    import re as _re

    import duckdb

    from hirelens.plans import jobs

    folder = f"{data_dir}/sf0.01"
    rows = duckdb.connect().sql(f"SELECT response_id, slug, run, payload FROM '{folder}/landed_responses.parquet'").fetchall()
    best = {}
    for response_id, slug, run, payload in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("hits"), list):
            continue
        source = f"job_ads_{slug}_{run}.json"
        for pos, hit in enumerate(doc["hits"]):
            if not isinstance(hit, dict) or hit.get("id") is None:
                continue
            raw_id = str(hit["id"]) if not isinstance(hit["id"], str) else hit["id"]
            m = _re.fullmatch(r"\s*([+-]?[0-9]+)\s*", raw_id)
            if not m or not -(2**63) <= int(m.group(1)) < 2**63:
                continue
            key = (source, pos, response_id)
            job_id = int(m.group(1))
            if job_id not in best or key < best[job_id][0]:
                best[job_id] = (key, hit.get("headline") or None)
    got = {r.job_id: r.title for r in jobs.landed_ads(spark, folder).collect()}
    assert got == {k: v[1] for k, v in best.items()}
