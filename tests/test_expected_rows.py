"""Small tables with the rows that each job must return, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.functions.variant import json_leaf
from contrail.operators import features, live, reports, staging, weather
from contrail.plans import models
from contrail.schemas import FLIGHT_SCHEMA
from flights_fixture import flight
from pyspark.sql import functions as F


def table(spark, *rows):
    return spark.createDataFrame(list(rows), FLIGHT_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feature_statistics(spark):
    staged = staging.stage_flights(table(
        spark,
        flight(departure_delay=30.0, air_time=100.0, month=1),
        flight(departure_delay=0.0, air_time=None, month=2, scheduled_departure="1830", day_of_week=6, distance=400.0),
        flight(departure_delay=15.0, destination_airport="SFO", month=2, distance=1500.0),
        flight(departure_delay=None, airline="UA", origin_airport=None, month=2),
    ))
    out = {(r.airline_iata, r.departure_delay_min): r for r in features.flight_features(staged).collect()}
    first, evening, far, united = (out[k] for k in (("AA", 30.0), ("AA", 0.0), ("AA", 15.0), ("UA", None)))
    assert first.airline_delay_rate == pytest.approx(2 / 3) and first.airline_avg_delay_min == 15.0
    assert (first.origin_delay_rate, first.origin_avg_delay_min) == (pytest.approx(2 / 3), 15.0)
    assert (first.route_delay_rate, first.route_avg_delay_min, first.route_avg_air_time_min, first.route_total_flights) == (0.5, 15.0, 100.0, 2)
    assert (far.route_delay_rate, far.route_total_flights, far.distance_category) == (1.0, 1, "long")
    assert (first.hour_delay_rate, evening.hour_delay_rate) == (pytest.approx(2 / 3), 0.0)
    assert (first.month_delay_rate, far.month_delay_rate) == (1.0, pytest.approx(1 / 3))
    assert (first.dow_delay_rate, evening.dow_delay_rate) == (pytest.approx(2 / 3), 0.0)
    assert (evening.time_of_day, evening.is_weekend, evening.distance_category) == ("afternoon", 1, "short")
    assert (united.airline_avg_delay_min, united.origin_delay_rate, united.route_total_flights) == (None, None, None)


def test_cancellations_and_delay_causes(spark):
    raw = table(
        spark,
        flight(airline=" AA", cancelled=1, cancellation_reason="A"), flight(airline="AA", cancelled=1, cancellation_reason="D"),
        flight(cancelled=None, cancellation_reason="B"), flight(weather_delay=5.0, airline_delay=1.0),
        flight(weather_delay=7.0), flight(airline="UA"), flight(airline=None, cancelled=1), flight(airline="AA\t", cancelled=1, cancellation_reason="a"),
    )
    assert rows_of(reports.cancellation_rates(raw)) == [
        ("AA", 5, 2, 1, 0, 0, 1, 0.4), ("AA\t", 1, 1, 0, 0, 0, 0, 1.0), ("UA", 1, 0, 0, 0, 0, 0, 0.0)]
    assert rows_of(reports.delay_cause_breakdown(staging.stage_flights(raw))) == [
        ("AA", 12.0, 1.0, None, None, 2), ("UA", None, None, None, None, 0)]


def test_sweeps_count_watched_airports_only(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour, 5)

    calls = spark.createDataFrame([(1, "AAA", at(1)), (2, "ZZZ", at(2)), (3, "BBB", at(3)), (4, "AAA", at(1))],
                                  "call_id bigint, airport_code string, fetched_at timestamp")
    watch = spark.createDataFrame([("AAA",), ("BBB",)], "airport_code string")
    accepted = calls.where("call_id in (1, 4)")
    assert [(r.sweep_hour.hour, r.fetched, r.total) for r in weather.weather_coverage(calls, accepted, watch).orderBy("sweep_hour").collect()] == [
        (1, 1, 2), (3, 0, 2)]


def test_integers_in_json(spark):
    body = spark.createDataFrame([('[10, 10.0, 1e1, 10.5, "10", null]',)], "body string").select(F.parse_json("body").alias("v"))
    got = body.select(*[json_leaf("v", f"$[{i}]", "bigint").alias(f"c{i}") for i in range(6)]).first()
    assert tuple(got) == (10, 10, 10, None, None, None)


def test_a_damaged_part_leaves_other_tables_counted(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/carriers.parquet")
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/flights.parquet")
    with open(f"{scratch}/flights.parquet/part-x.parquet", "wb") as file:
        file.write(b"PAR1 damaged")
    got = models.table_row_counts(spark, scratch, ("flights", "carriers", "missing"))
    assert rows_of(got) == [("carriers", 3), ("flights", None), ("missing", None)]


def test_weather_layout_without_observations(spark, scratch, small_dir):
    for name in ("weather_polls", "watch_airports"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert models.layout_weather(spark, scratch).count() == 0


def test_models_and_publishing_over_a_loaded_table(spark, scratch):
    loaded = staging.label_raw_flights(table(spark, flight(), flight(airline="UA"), flight(cancelled=1)))
    sizes = {r.model: r.rows for r in models.refresh_models(spark, scratch, loaded).collect()}
    assert sizes == {"stg_flights": 2, "int_flight_features": 2, "mart_delay_summary": 5}
    stored = f"mart_delay_summary_{models._tag(scratch)}"
    assert models.publish_summary(spark, scratch, table=stored).first().serving_rows == 5


def test_rotations_follow_an_aircraft_through_its_day(spark):
    def leg(clock, arrival, **more):
        return flight(**{"tail_number": "N1", "scheduled_departure": clock, "arrival_delay": arrival, "departure_delay": 20.0, **more})

    raw = table(spark, leg("905", 5.0), leg("0905", 30.0), leg("1200", None), leg("1200", None), leg("2400", 1.0, departure_delay=0.0),
                leg("1300", 1.0, day=11), leg("1300", 1.0, tail_number=" "), leg("1300", 1.0, tail_number=None), leg(None, 99.0))
    got = reports.aircraft_rotations(raw).select("departure_clock", "previous_clock", "previous_arrival_delay_min", "knock_on")
    assert rows_of(got) == sorted([(905, None, None, 0)] * 2 + [(1200, 905, 30.0, 1)] * 2 + [(2400, 1200, None, 0)]
                                  + [(1300, None, None, 0)] * 3 + [(None, None, None, 0)], key=str)


def test_gaps_between_sightings(spark):
    def at(minute, second=0):
        return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute, seconds=second)

    seen = [("a", at(0)), ("a", at(0)), ("a", at(60)), ("a", at(120, 30)), ("b", at(5)), (None, at(0)), (None, at(500))]
    got = live.live_flight_gaps(spark.createDataFrame(seen, "icao24 string, fetched_at timestamp"))
    assert [(r.icao24, r.last_seen, r.seen_again, r.gap_minutes) for r in got.collect()] == [("a", at(60), at(120, 30), 60.5)]
