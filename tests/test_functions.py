import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    band,
    date_from_parts,
    duration_minutes,
    hour_from_text,
    parse_decimal_comma,
    percent_half_up,
    safe_ratio,
    weekday_label,
    weekday_order,
    within_bounds,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_parse_decimal_comma(spark):
    data = [("48,85",), (" 2,35 ",), ("48.85",), ("NA",), ("-",), ("",), (None,), ("-0,5",)]
    got = one(spark, parse_decimal_comma("t"), data, "t string")
    assert got == [48.85, 2.35, 48.85, None, None, None, None, -0.5]


def test_within_bounds_is_inclusive_and_keeps_nulls(spark):
    got = one(spark, within_bounds("v", 0, 300), [(0,), (300,), (-1,), (301,), (None,)], "v int")
    assert got == [0, 300, None, None, None]


def test_hour_from_text(spark):
    data = [("17:30",), ("08:05",), ("1730",), ("xx:10",), (None,), ("",)]
    assert one(spark, hour_from_text("h"), data, "h string") == [17, 8, 1730, None, None, None]


def test_date_from_parts(spark):
    data = [(2024, 2, 29), (2024, 2, 30), (2023, 2, 29), (2024, None, 5), (2024, 13, 1), (2023, 12, 31)]
    got = one(spark, date_from_parts("y", "m", "d"), data, "y int, m int, d int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2023, 12, 31)]


def test_weekday_label_and_order(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (None,)], "d date")
    rows = df.select(weekday_label("d").alias("w")).select("w", weekday_order("w").alias("o")).collect()
    assert [(r.w, r.o) for r in rows] == [("Mon", 1), ("Sun", 7), (None, None)]


def test_percent_half_up_rounds_exact_ratio(spark):
    data = [(1, 3), (2, 3), (1, 8), (1, 16), (0, 5), (5, 0), (1, 200)]
    got = one(spark, percent_half_up("k", "n"), data, "k long, n long")
    assert got == [33.33, 66.67, 12.5, 6.25, 0.0, None, 0.5]


def test_safe_ratio_never_divides_by_zero(spark):
    data = [(10.0, 2.0), (10.0, 0.0), (None, 2.0), (10.0, None), (10.0, -1.0)]
    assert one(spark, safe_ratio("a", "b"), data, "a double, b double") == [5.0, None, None, None, None]


def test_duration_bands_lower_edges_inclusive(spark):
    start = dt.datetime(2024, 1, 1, 12, 0, 0)
    ends = [start - dt.timedelta(seconds=1), start, start + dt.timedelta(minutes=5), start + dt.timedelta(minutes=14, seconds=59, microseconds=500000), start + dt.timedelta(hours=1)]
    df = spark.createDataFrame([(start, e) for e in ends], "s timestamp_ntz, e timestamp_ntz").select(
        duration_minutes("s", "e").alias("m")
    )
    rows = df.select("m", band("m", (0.0, 5.0, 15.0, 30.0, 60.0), ("0-5", "5-15", "15-30", "30-60", "60+"), "invalid").alias("b")).collect()
    assert [r.b for r in rows] == ["invalid", "0-5", "5-15", "5-15", "60+"]
    assert rows[3].m == pytest.approx(14.991666666)


def test_helpers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("48,85", "17:30")], "t string, h string").select(
        parse_decimal_comma("t"), hour_from_text("h"), F.lit(1)
    )
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
