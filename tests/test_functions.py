"""Row-level rules: id validity, date parsing, skill groups, widths and variant keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_ad_timestamp
from hirelens.functions.ids import parse_job_id, reject_reason


@pytest.mark.parametrize(
    "text, expected",
    [
        ("42", 42),
        (" 42 ", 42),
        ("+7", 7),
        ("-3", -3),
        ("0042", 42),
        ("", None),
        ("   ", None),
        ("saknas", None),
        ("ID-123", None),
        ("12.5", None),
        ("99999999999999999999", None),
        ("9223372036854775807", 9223372036854775807),
        (None, None),
    ],
)
def test_parse_job_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "id string")
    assert df.select(parse_job_id(F.col("id"))).first()[0] == expected


def test_reject_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("abc",), ("5",)], "id string")
    hit = F.struct(F.col("id"))
    got = [r[0] for r in df.select(reject_reason(hit, F.col("id"))).collect()]
    assert got == ["missing_id", "missing_id", "missing_id", "bad_id", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-09-03T14:40:21+02:00", dt.datetime(2025, 9, 3, 14, 40, 21)),
        ("2025-09-03T14:40:21Z", dt.datetime(2025, 9, 3, 14, 40, 21)),
        ("2025-09-03 14:40:21", dt.datetime(2025, 9, 3, 14, 40, 21)),
        ("2025-09-03T14:40:21.250", dt.datetime(2025, 9, 3, 14, 40, 21, 250000)),
        ("2025-09-03", dt.datetime(2025, 9, 3)),
        (" 2025-09-03 ", dt.datetime(2025, 9, 3)),
        ("2025-13-01T08:00:00", None),
        ("2025-02-30", None),
        ("31/12/2025", None),
        ("snarast", None),
        ("not a date", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_ad_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_ad_timestamp(F.col("t"))).first()[0] == expected


def test_formats_are_parsed_row_by_row(spark):
    df = spark.createDataFrame([("2025-01-02",), ("2025-01-02T03:04:05+01:00",), ("x",)], "t string").repartition(1)
    got = [r[0] for r in df.select(parse_ad_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5), None]


def test_days_open_ignore_the_session_time_zone(spark):
    from hirelens.operators import market
    from hirelens.schema import JOB_ADS

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        small = spark.sql(
            "SELECT 1L AS job_id, 'x' AS occupation, timestamp_ntz'2025-03-29 12:00:00' AS publication_date, "
            "timestamp_ntz'2025-03-31 12:00:00' AS application_deadline"
        )
        ads = small.select(
            *[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in JOB_ADS.fields]
        )
        assert market.days_to_deadline_stats(ads).first()["avg_days"] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_run_stamp(spark):
    from hirelens.functions.dates import parse_run_stamp

    df = spark.createDataFrame([("20250104_080000",), ("20251301_000000",), ("x",)], "s string")
    got = [r[0] for r in df.select(parse_run_stamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2025, 1, 4, 8, 0, 0), None, None]
