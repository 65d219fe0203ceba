"""Reading numbers and instants out of text."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from invlint.functions.parsing import json_object, lenient_real, parse_instant, whole_days
from invlint.functions.text import full_id, normalize_text, short_id
from invlint.plans import jobs
from invlint.plans.reference_sql import reference_sql

NUMBERS = [
    ("12.5 USD", 12.5),
    ("$9.99", 0.0),
    ("1,200.00", 1.0),
    (" 7.25", 7.25),
    ("n/a", 0.0),
    ("", 0.0),
    ("0", 0.0),
    ("-5", -5.0),
    ("3 ea", 3.0),
    ("12.0000", 12.0),
    ("NaN", 0.0),
    ("-Infinity", 0.0),
    ("+.5e2x", 50.0),
    ("1e", 1.0),
    (None, None),
]


def test_lenient_real_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(lenient_real("t")).collect()]
    assert got == [v for _, v in NUMBERS]


INSTANTS = [
    ("2026-06-01T00:00:00Z", 1780272000000),
    ("2026-06-01 00:00:00", 1780272000000),
    ("2026-06-01", 1780272000000),
    ("2026-06-01T09:00+09:00", 1780272000000),
    ("2026-06-01T00:00:00.123456Z", 1780272000123),
    ("2026-7-2", None),
    ("31/12/2025", None),
    ("unknown", None),
    ("2026-02-30", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_parse_instant_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in INSTANTS], "t string")
        got = [r[0] for r in df.select(F.unix_millis(parse_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [v for _, v in INSTANTS]


def test_whole_days_truncates_toward_zero(spark):
    day = 86_400_000
    df = spark.createDataFrame([(30 * day + 1,), (-day - 1,), (day - 1,)], "ms long")
    assert [r[0] for r in df.select(whole_days(F.col("ms"))).collect()] == [30, -1, 0]


def test_normalize_text():
    assert normalize_text("  Ｎew \tPRODUCT  ") == "new product"
    assert normalize_text("Straße") == "strasse"
    assert normalize_text("") == ""
    assert normalize_text(None) is None


@pytest.mark.parametrize("name", ["lenient_real", "order_age_days"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsing_jobs_match_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    if name == "order_age_days":
        df = df.withColumn("order_instant", F.unix_millis("order_instant"))
        sql = f"SELECT * REPLACE (epoch_ms(order_instant) AS order_instant) FROM ({reference_sql(name)})"
    else:
        sql = reference_sql(name)
    assert_same_rows(spark_rows(df), duck_rows(root, sql))


def test_json_object_accepts_one_object_and_nothing_else(spark):
    good = {'{"a":1}': "1", ' {"a": "x]"} ': "x]", '{"b":2}': None}
    bad = ['{"a":1}]', '{"a":1}] junk', '{"a":1},{"a":2}', '{"a":1}{"a":2}', '{"a":1} x', '{"a":1', "[1]", "1", '"{"', "null", "", "{'a':1}", '{"a":1},"', '{"a":1}],["']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    read = {r.t: r.m for r in rows.select("t", json_object(F.col("t")).alias("m")).collect()}
    assert {t: read[t].get("a") for t in good} == good
    assert [t for t in [*bad, None] if read[t] is not None] == []


def test_short_ids_are_as_distinct_as_the_ids_and_give_them_back(spark):
    uuid = "888bdda9-7870-4026-3684-1bf43d1fa9d1"
    others = [uuid.upper(), uuid.replace("-", ""), "-" * 36, "g" + uuid[1:], "888bdda9-7870-4026-3684--bf43d1fa9d1", "A-17", "x" * 16, "\u00e9", " ", "", None]
    df = spark.createDataFrame([(t,) for t in [uuid, *others]], "t string")
    rows = df.select("t", short_id("t").alias("short")).select("t", "short", full_id("short").alias("full")).collect()
    assert [r.full for r in rows] == [r.t for r in rows]
    assert len({r.short for r in rows}) == len(rows)
    assert len(rows[0].short) == 16
