"""The stored live table, weather at live flights, the warehouse and the delay model, on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from contrail.operators import enrich, live
from contrail.plans import feeds, models
from contrail.schemas import LIVE_FLIGHT_SCHEMA

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def poll(poll_id, at, flights):
    state = ["abc123", "AAL12   ", "United States", 1, 1, -90.0, 40.0, 1.0, False, 1.0, 1.0, 1.0, None, 1.0, None, False, 0]
    return (poll_id, at, json.dumps({"time": 1, "states": [state] * flights}) if flights else "Too Many Requests")


def run_by_run(polls):
    """(poll_id, appended, removed, stored) by keeping a plain list."""
    table, out = [], []
    for poll_id, at, n in sorted(polls, key=lambda p: (p[1], p[0])):
        kept = [t for t in table if t >= at - 24 * HOUR] if n else table
        out.append((poll_id, n, len(table) - len(kept), len(kept) + n))
        table = kept + [at] * n
    return sorted(out), table


def test_live_table_keeps_a_day_over_several_calls(spark, scratch):
    chance = random.Random(5)
    times = [START + chance.randrange(0, 130) * HOUR for _ in range(30)]
    times += [START, START + 24 * HOUR, START + 24 * HOUR, START + 400 * HOUR, START + 401 * HOUR]
    polls = [(i, at, chance.choice([0, 0, 1, 2, 3])) for i, at in enumerate(times)]
    wanted, table = run_by_run(polls)
    polls.sort(key=lambda p: (p[1], p[0]))
    found = []
    for part in (polls[:20], polls[15:]):  # five polls land again
        landed = spark.createDataFrame([poll(*p) for p in part + part[:2]], "poll_id bigint, fetched_at timestamp, body string")
        report = feeds.run_live_table(spark, landed, "live_table_test", scratch)
        found += [(r.poll_id, r.rows_appended, r.rows_removed, r.rows_stored) for r in report.collect()]
    assert sorted(found) == wanted
    assert sorted(r.fetched_at for r in spark.table("live_table_test").collect()) == sorted(table)


def live_rows(spark, *rows):
    """Live flights from (callsign, fetched_at, latitude, longitude)."""
    return spark.createDataFrame(
        [("abc123", c, c[:3], lon, lat, None, None, None, None, None, False, at) for c, at, lat, lon in rows], LIVE_FLIGHT_SCHEMA)


def test_weather_at_the_nearest_airport_by_then(spark):
    watch = spark.createDataFrame([("BBB", 40.0, -90.0), ("AAA", 40.0, -92.0), ("CCC", 30.0, -80.0)],
                                  "airport_code string, lat double, lon double")
    calls = [(1, "AAA", START, 50.0), (2, "AAA", START, 51.0), (3, "AAA", START + 50 * HOUR, 60.0), (4, "BBB", START + HOUR, 70.0)]
    observed = spark.createDataFrame(
        [(i, code, at, temp, None, None, "Rain", 0.0, None) for i, code, at, temp in calls],
        "call_id bigint, airport_code string, fetched_at timestamp, temp_f double, wind_speed_mph double, "
        "visibility_m int, weather_main string, rain_1h_mm double, snow_1h_mm double")
    flights = live_rows(spark, ("TIE1", START, 41.0, -91.0), ("TIE1", START, 41.0, -91.0), ("OLD1", START + 49 * HOUR, 40.0, -92.5),
                        ("NEW1", START + 50 * HOUR, 40.0, -92.5), ("EARLY1", START, 40.0, -90.0), ("NONE1", START + 90 * HOUR, 30.0, -81.0))
    found = enrich.live_flight_weather(flights, observed, watch).collect()
    assert sorted((r.callsign, r.airport_code, r.observed_at, r.temp_f) for r in found if r.observed_at) == [
        ("NEW1", "AAA", START + 50 * HOUR, 60.0), ("OLD1", "AAA", START, 51.0),
        ("TIE1", "AAA", START, 51.0), ("TIE1", "AAA", START, 51.0)]
    assert sorted((r.callsign, r.airport_code, r.weather_main) for r in found if not r.observed_at) == [
        ("EARLY1", "BBB", None), ("NONE1", "CCC", None)]
    south = next(r for r in found if r.callsign == "NONE1")
    angle = math.acos(math.sin(math.radians(30)) ** 2 + math.cos(math.radians(30)) ** 2 * math.cos(math.radians(1)))
    assert math.isclose(south.distance_miles, 3958.8 * angle, rel_tol=1e-6)
    bare = enrich.live_flight_weather(flights, observed, watch.limit(0)).collect()
    assert len(bare) == 6 and all(r.airport_code is None and r.observed_at is None for r in bare)


def test_warehouse_twice(spark, small_dir):
    first = {r.table_name: (r.row_count, r.delayed_flights) for r in models.rebuild_warehouse(spark, small_dir).collect()}
    assert first["flights"] == (models.load_flight_files(spark, small_dir).count(), first["flights"][1])
    assert first["airlines"][1] is None and first["airports"][0] == spark.read.parquet(f"{small_dir}/airport_list.parquet").count()
    assert first["stg_flights"] == first["int_flight_features"]
    assert first["mart_delay_summary"] == first["serving.mart_delay_summary"]
    assert {r.table_name: (r.row_count, r.delayed_flights) for r in models.rebuild_warehouse(spark, small_dir).collect()} == first
