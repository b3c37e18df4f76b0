"""Staging, labelling and rejection rules on hand-built rows and on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import staging
from contrail.plans import history
from contrail.schemas import STAGED_COLUMNS
from duck import assert_same
from flights_fixture import edge_flights, flight


def test_validity_rules_drop_and_keep(spark):
    staged = staging.stage_flights(edge_flights(spark))
    # 27 rows: cancelled 1/NULL, NULL year, month 0/13/NULL, day 0/32/NULL dropped.
    assert staged.count() == 27 - 9
    assert staged.filter((F.col("month") == 2) & (F.col("day") == 31)).count() == 1
    assert staged.filter(F.col("is_diverted") == 1).count() == 1
    assert staged.filter(F.col("departure_delay_min") == 99.0).count() == 2
    assert staged.filter(F.col("is_cancelled") != 0).count() == 0
    assert staged.columns == STAGED_COLUMNS


def test_labels_hours_and_codes(spark):
    rows = staging.stage_flights(edge_flights(spark)).collect()
    by_delay = {r.departure_delay_min: (r.is_delayed, r.delay_minutes) for r in rows[:4]}
    assert by_delay == {-5.0: (0, 0.0), 14.0: (0, 14.0), 15.0: (1, 15.0), None: (0, 0.0)}
    hours = sorted({r.scheduled_hour for r in rows})
    assert hours == [0, 9, 24]
    codes = {r.airline_iata for r in rows}
    assert {"UA", "AA\t", "", None, "AA"} <= codes
    assert {r.origin_airport for r in rows} >= {"SFO", "ord", "ORD"}


def test_staging_rejects_account_for_every_row(spark):
    out = {r.rule: r.rows for r in staging.staging_rejects(edge_flights(spark)).collect()}
    assert out == {"cancelled": 2, "year_null": 1, "month_invalid": 3, "day_invalid": 3, "kept": 18}


def test_label_raw_flights_keeps_cancelled(spark):
    raw = spark.createDataFrame([flight(cancelled=1, departure_delay=20.0), flight(departure_delay=None)],
                                edge_flights(spark).schema)
    out = staging.label_raw_flights(raw).collect()
    assert [r.is_delayed for r in out] == [1, 0]
    assert dict(staging.label_raw_flights(raw).dtypes)["is_delayed"] == "tinyint"


def test_stage_flights_matches_sql(spark, medium_dir):
    assert_same(history.staged_flights(spark, medium_dir), staging.STAGE_FLIGHTS_SQL, medium_dir)


def test_staging_rejects_match_sql(spark, medium_dir):
    assert_same(history.staging_rejects(spark, medium_dir), staging.STAGING_REJECTS_SQL, medium_dir)


def test_stage_view_is_registered(spark, small_dir):
    history.stage_flights(spark, small_dir)
    assert spark.table("stg_flights").count() == history.staged_flights(spark, small_dir).count()
