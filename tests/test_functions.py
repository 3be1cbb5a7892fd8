"""Edge cases of the column rules: points, departures and time parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions.coords import coord_format, parse_point, with_point
from tripflow.functions.nulls import null_tokens_to_null
from tripflow.functions.timeparts import parse_departure, time_of_day, week_start

POINT_CASES = [
    ("POINT (7.5 45.25)", (45.25, 7.5), "wkt"),
    ("POINT(-46.5  -23.5)", (-23.5, -46.5), "wkt"),
    ("POINT (7.5 45.25) tail", (45.25, 7.5), "wkt"),
    ("POINT (0 0)", (0.0, 0.0), "wkt"),
    ("POINT (-0 -0.0)", (0.0, 0.0), "wkt"),
    ("POINT (200 95)", (95.0, 200.0), "wkt"),
    ("45.25,7.5", (45.25, 7.5), "pair"),
    ("45.25, 7.5", (45.25, 7.5), "pair"),
    ("4.5e1,+7.5", (45.0, 7.5), "pair"),
    (None, None, "missing"),
    ("", None, "missing"),
    ("NA", None, "missing"),
    ("unknown", None, "unrecognised"),
    ("point (7.5 45.25)", None, "unrecognised"),
    (" POINT (7.5 45.25)", None, "unrecognised"),
    ("POINT ( 7.5 45.25 )", None, "unrecognised"),
    ("POINT (1e1 45)", None, "unrecognised"),
    ("POINT (1 2 3)", None, "unrecognised"),
    ("POINT (1.2.3 45)", None, "malformed"),
    ("POINT (- 45)", None, "malformed"),
    ("POINT (7.5,45.25)", None, "malformed"),
    ("1,2,3", None, "malformed"),
    ("45.25,", None, "malformed"),
    ("1d,2", None, "malformed"),
    ("nan,inf", None, "malformed"),
    ("1e999,5", None, "malformed"),
]


def test_point_rule(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in POINT_CASES], "t string")
    got = df.select("t", parse_point("t").alias("p"), coord_format("t").alias("f")).collect()
    for row, (text, want, fmt) in zip(got, POINT_CASES):
        point = None if row.p is None else (row.p.lat, row.p.lon)
        assert point == want, text
        assert row.f == fmt, text
        if point is not None:
            assert str(point[0]) != "-0.0" and str(point[1]) != "-0.0"


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "na", " NA", "unknown", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_tokens_to_null("v")).collect()]
    assert got == [None] * 7 + ["na", " NA", "unknown", None]


TIME_CASES = [
    ("2025-03-30 02:30:00", dt.datetime(2025, 3, 30, 2, 30)),
    (" 2025-04-01T10:11:12 ", dt.datetime(2025, 4, 1, 10, 11, 12)),
    ("2025-04-01 10:11:12.123456", dt.datetime(2025, 4, 1, 10, 11, 12, 123456)),
    ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)),
    ("2025-02-29 10:00:00", None),
    ("2025-04-01 24:00:00", None),
    ("01/04/2025 10:11", None),
    ("2025/04/01 10:11:12", None),
    ("2025-04-01 10:11:12Z", None),
    ("2025-04-01 10:11:12+02:00", None),
    ("2025-04-01", None),
    ("2025-04-01 10:11:12.1234567", None),
    ("NULL", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Prague", "America/Los_Angeles"])
def test_time_rule_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        rows = df.select(parse_departure("t").alias("ts")).select("ts", F.hour("ts").alias("h")).collect()
        assert [r.ts for r in rows] == [w for _, w in TIME_CASES]
        assert rows[0].h == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_time_of_day_and_week(spark):
    hours = ["00:00:00", "05:59:59", "06:00:00", "11:59:59", "12:00:00", "17:59:59", "18:00:00", "23:59:59"]
    df = spark.createDataFrame([(f"2018-05-06 {h}",) for h in hours] + [(None,)], "t string")
    labels = [r[0] for r in df.select(time_of_day(parse_departure("t"))).collect()]
    assert labels == ["Late Night"] * 2 + ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + [None]
    weeks = spark.createDataFrame(
        [("2018-05-06 23:59:59",), ("2018-05-07 00:00:00",), ("2021-01-01 12:00:00",)], "t string"
    ).select(week_start(parse_departure("t")).alias("w"))
    assert [r.w for r in weeks.collect()] == [dt.datetime(2018, 4, 30), dt.datetime(2018, 5, 7), dt.datetime(2020, 12, 28)]


def test_points_are_added_with_few_regular_expressions(spark):
    """A coordinate column is matched three times at most, and gets the same points and forms as by the rule in one expression."""
    odd = ["POINT\t(1\x0b\n2)x,y", "POINT (.5 5.)", "POINT (. 5)", "POINT (1-2 5)", "POINT", "POINT,1", "\x0b1 ,\f2\r", "\u00a01,2", "1 2,3", ",", "5.,.5", f"POINT (1 {'9' * 400})"]
    df = spark.createDataFrame([(text,) for text in [case[0] for case in POINT_CASES] + odd], "text string").repartition(2)
    added = with_point(df, "text", "point", format_col="form")
    rows = added.select("text", "point", "form", parse_point("text").alias("want"), coord_format("text").alias("want_form")).collect()
    assert len(rows) == len(POINT_CASES) + len(odd)
    assert [(r.text, r.point, r.form) for r in rows] == [(r.text, r.want, r.want_form) for r in rows]
    plan = with_point(df, "text", "point")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("regexp_extract(") + plan.count("regexp_replace(") + plan.count("RLIKE") <= 3
