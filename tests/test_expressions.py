"""Column expressions on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.functions import expressions as X


def values(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_round_half_away_after_fifteen_digits(spark):
    data = [(23 / 80 * 100,), (-0.25,), (0.05,), (-1.25,), (None,), (2.5e-5,)]
    got = values(spark, X.round_decimal("x"), data, "x double")
    assert got == [28.8, -0.3, 0.1, -1.3, None, 0.0]


def test_plain_round_would_miss_the_tie(spark):
    got = values(spark, F.round("x", 1), [(23 / 80 * 100,)], "x double")
    assert got == [28.7]


def test_scheduled_hour(spark):
    data = [("0005",), ("0959",), ("2359",), ("2400",), (None,), ("905",)]
    assert values(spark, X.scheduled_hour("t"), data, "t string") == [0, 9, 23, 24, 0, 9]


def test_delay_label_and_minutes(spark):
    data = [(-5.0,), (14.0,), (15.0,), (None,)]
    assert values(spark, X.is_delayed("d"), data, "d float") == [0, 0, 1, 0]
    assert values(spark, X.delay_minutes("d"), data, "d float") == [0.0, 14.0, 15.0, 0.0]


def test_buckets(spark):
    hours = [(h,) for h in [5, 6, 9, 10, 14, 15, 19, 20, 24, None]]
    assert values(spark, X.time_of_day("h"), hours, "h int") == [
        "evening", "morning", "morning", "midday", "midday", "afternoon", "afternoon",
        "evening", "evening", "evening",
    ]
    assert values(spark, X.is_weekend("d"), [(5,), (6,), (7,), (None,)], "d int") == [0, 1, 1, 0]
    miles = [(499.0,), (500.0,), (1499.0,), (1500.0,), (None,)]
    assert values(spark, X.distance_category("m"), miles, "m double") == [
        "short", "medium", "medium", "long", "long",
    ]


def test_strip_matches_python(spark):
    samples = ["  xyz123  ", "\tN1\n", " AB ", "\x1cQ\x1f", "   ", "", "a b"]
    got = values(spark, X.strip_unicode_space("s"), [(s,) for s in samples], "s string")
    assert got == [s.strip() for s in samples]


def test_callsign_and_prefix(spark):
    got = spark.createDataFrame([("xyz123  ",), ("n1",)], "c string").select(
        X.clean_callsign("c").alias("c")).select("c", X.airline_prefix("c").alias("p")).collect()
    assert [(r.c, r.p) for r in got] == [("XYZ123", "XYZ"), ("N1", "N1")]


def test_null_tokens(spark):
    tokens = ["", "NA", "N/A", "NULL", "nan", "None", "<NA>", "-nan", "#N/A", "n/a", "null"]
    kept = ["0005", " x ", "NAN", "na"]
    got = values(spark, X.null_if_token("s"), [(t,) for t in tokens + kept], "s string")
    assert got == [None] * len(tokens) + kept
