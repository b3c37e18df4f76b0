"""Aircraft-state and weather decoding on hand-made landed responses.

Every poll, call, callsign and airport below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from contrail.operators import live, weather
from contrail.schemas import STATE_POLL_SCHEMA, WEATHER_POLL_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

BASE_STATE = ["a1b2c3", "xyz123  ", "United States", 1, 1, -80.5, 30.25, 9000.0, False, 230.0,
              90.0, 0.0, None, 9100.0, "1200", False, 0]


def state(**changes):
    vec = list(BASE_STATE)
    names = ["icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude",
             "latitude", "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate",
             "sensors", "geo_altitude", "squawk", "spi", "position_source"]
    for k, v in changes.items():
        vec[names.index(k)] = v
    return vec


def polls(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, STATE_POLL_SCHEMA)


def body(*states):
    return json.dumps({"time": 1, "states": list(states)})


def test_decode_types_and_lengths(spark):
    long_vec = state() + ["extra"]
    wrong = state(velocity="12", icao24=5, on_ground="false", time_position=1.5)
    df = live.decode_state_vectors(polls(spark, [body(state(), long_vec, wrong)]))
    rows = df.orderBy("n_elements").collect()
    assert [r.n_elements for r in rows] == [17, 17, 18]
    normal = [r for r in rows if r.icao24 == "a1b2c3" and r.n_elements == 17][0]
    assert (normal.callsign, normal.longitude, normal.on_ground, normal.position_source) == ("xyz123  ", -80.5, False, 0)
    assert normal.longitude == -80.5 and normal.baro_altitude == 9000.0
    bad = [r for r in rows if r.icao24 is None][0]
    assert bad.velocity is None and bad.on_ground is None and bad.time_position is None
    assert bad.latitude == 30.25
    assert dict(df.dtypes)["sensors"] == "array<int>"


def test_integer_json_numbers_fill_double_columns(spark):
    df = live.decode_state_vectors(polls(spark, [body(state(longitude=-80, sensors=[1, 2]))]))
    row = df.collect()[0]
    assert row.longitude == -80.0 and row.sensors == [1, 2]


def test_bodies_without_states(spark):
    bodies = ['{"states": null}', '{"time": 5}', '{"states": []}', "Too Many Requests",
              '{"states": [["a"', body(state()), "[1, 2]"]
    src = polls(spark, bodies)
    assert live.decode_state_vectors(src).count() == 1
    reasons = {r.poll_id: r.reason for r in live.state_poll_rejects(src).collect()}
    assert reasons == {1: "no_states", 2: "no_states", 3: "empty_states", 4: "not_json",
                       5: "not_json", 7: "not_json"}


def test_live_filters(spark):
    states = [
        state(),
        state(callsign="n1"),
        state(callsign=None), state(callsign=""), state(callsign="   "), state(callsign="\t"),
        state(on_ground=True), state(on_ground=None), state(origin_country="Canada"),
        state(latitude=24.396308, longitude=-125.0), state(latitude=49.384358, longitude=-66.93457),
        state(latitude=24.0), state(longitude=-60.0), state(latitude=None),
    ]
    out = live.live_flights(polls(spark, [body(*states)])).collect()
    assert sorted((r.callsign, r.airline_icao) for r in out) == [
        ("N1", "N1"), ("XYZ123", "XYZ"), ("XYZ123", "XYZ"), ("XYZ123", "XYZ")]


def test_repeated_polls_count_once_and_aircraft_repeat_across_polls(spark):
    src = polls(spark, [body(state()), body(state())])
    twice = src.unionByName(src)
    out = live.live_flights(twice)
    assert out.count() == 2
    assert out.select("fetched_at").distinct().count() == 2


def test_retention_cutoff_is_inclusive(spark):
    as_of = T0 + dt.timedelta(hours=24)
    rows = [(1, T0, body(state())), (2, T0 - dt.timedelta(microseconds=1), body(state())),
            (3, as_of + dt.timedelta(hours=1), body(state()))]
    lv = live.live_flights(spark.createDataFrame(rows, STATE_POLL_SCHEMA))
    kept = sorted(r.fetched_at for r in live.recent_live_flights(lv, as_of, 24).collect())
    assert [k.replace(tzinfo=None) for k in kept] == [T0.replace(tzinfo=None), (as_of + dt.timedelta(hours=1)).replace(tzinfo=None)]


def test_latest_positions_and_activity(spark):
    rows = [(1, T0, body(state(callsign="AAA1"), state(icao24="b", callsign="BBB2"))),
            (2, T0 + dt.timedelta(hours=1), body(state(callsign="AAA9", latitude=31.0),
                                                 state(callsign="AAA3", latitude=32.0)))]
    lv = live.live_flights(spark.createDataFrame(rows, STATE_POLL_SCHEMA))
    latest = {r.icao24: r for r in live.latest_positions(lv).collect()}
    assert latest["a1b2c3"].callsign == "AAA9" and latest["a1b2c3"].latitude == 31.0
    act = {r.icao24: r for r in live.aircraft_activity(lv).collect()}
    assert (act["a1b2c3"].polls, act["a1b2c3"].callsigns, act["a1b2c3"].last_callsign) == (2, 3, "AAA9")
    counts = {(r.airline_icao, r.aircraft, r.observations) for r in live.hourly_airborne_counts(lv).collect()}
    assert counts == {("AAA", 1, 1), ("BBB", 1, 1), ("AAA", 1, 2)}


# ---------------------------------------------------------------- weather

BASE_WEATHER = {"main": {"temp": 50.5}, "wind": {"speed": 3}, "clouds": {"all": 1},
                "weather": [{"main": "Rain"}, {"main": "Mist"}]}


def weather_body(case: int) -> str:
    b = json.loads(json.dumps(BASE_WEATHER))
    if case == 0:
        return '{"main": {"temp": 50.5'
    if case == 1:
        del b["wind"]
    if case == 2:
        b["weather"] = []
    if case == 3:
        b["rain"] = None
    if case == 4:
        b["rain"] = {"1h": None}
    if case == 5:
        b["rain"] = {"3h": 1}
    if case == 6:
        b["rain"] = {"1h": 0.5}
    if case == 7:
        b["main"] = {}
    if case == 9:
        b["main"] = None
    if case == 10:
        b["main"]["temp"] = "50.5"
        b["snow"] = "heavy"
    return json.dumps(b)


def calls(spark, cases, airport="AAA"):
    rows = [(100 + c, airport, T0 + dt.timedelta(minutes=c), weather_body(c)) for c in cases]
    return spark.createDataFrame(rows, WEATHER_POLL_SCHEMA)


def test_weather_cases(spark):
    watch = spark.createDataFrame([("AAA", 1.0, 2.0)], "airport_code string, lat double, lon double")
    out = {r.fetched_at.minute: r for r in weather.weather_observations(calls(spark, range(10)), watch).collect()}
    assert sorted(out) == [4, 5, 6, 7, 8]
    assert out[4].rain_1h_mm is None
    assert out[5].rain_1h_mm == 0.0
    assert out[6].rain_1h_mm == 0.5
    assert (out[7].temp_f, out[7].humidity_pct, out[7].pressure_hpa) == (None, None, None)
    assert (out[8].weather_main, out[8].wind_gust_mph, out[8].rain_1h_mm, out[8].snow_1h_mm) == ("Rain", None, 0.0, 0.0)
    assert out[8].temp_f == 50.5 and out[8].wind_speed_mph == 3.0


def test_weather_reject_reasons(spark):
    reasons = {r.call_id - 100: r.reason for r in weather.weather_rejects(calls(spark, range(11))).collect()}
    assert reasons == {0: "not_json", 1: "wind", 2: "weather", 3: "rain", 9: "main", 10: "snow"}


def test_weather_only_for_watched_airports_and_once_per_call(spark):
    watch = spark.createDataFrame([("AAA", 1.0, 2.0)], "airport_code string, lat double, lon double")
    src = calls(spark, [8]).unionByName(calls(spark, [8])).unionByName(
        calls(spark, [6], airport="BBB"))
    assert weather.weather_observations(src, watch).count() == 1


def test_current_weather_keeps_newest(spark):
    watch = spark.createDataFrame([("AAA", 1.0, 2.0)], "airport_code string, lat double, lon double")
    first = weather.accepted_observations(calls(spark, [6, 8]), watch)
    current = weather.latest_observation(first)
    late = weather.accepted_observations(calls(spark, [4]), watch)
    merged = weather.merge_current_weather(current, late).collect()
    assert len(merged) == 1 and merged[0].call_id == 108


def test_precipitation_rates_split_wet_and_dry(spark):
    from contrail.operators import enrich, staging
    from contrail.schemas import FLIGHT_SCHEMA
    from flights_fixture import flight

    watch = spark.createDataFrame([("AAA", 1.0, 2.0)], "airport_code string, lat double, lon double")
    obs = weather.accepted_observations(calls(spark, [6, 8]), watch)  # 12:06 wet, 12:08 dry
    raw = spark.createDataFrame([
        flight(origin_airport="AAA", year=2026, month=3, day=1, scheduled_departure="1200", departure_delay=30.0),
        flight(origin_airport="AAA", year=2026, month=3, day=1, scheduled_departure="1300", departure_delay=0.0),
    ], FLIGHT_SCHEMA)
    out = enrich.precipitation_delay_rates(staging.stage_flights(raw), obs).collect()
    # The 12:00 hour's latest call (12:08) is dry; the 13:00 flight finds no observation.
    assert [(r.origin_airport, r.wet_flights, r.dry_flights, r.dry_delay_rate) for r in out] == [("AAA", 0, 1, 1.0)]


def _feed_oracles():
    from contrail.operators import enrich
    from contrail.plans import feeds

    return [
        (feeds.live_flights, live.LIVE_FLIGHTS_SQL),
        (feeds.recent_live_flights, live.RECENT_LIVE_FLIGHTS_SQL),
        (feeds.preview_live_flights, live.PREVIEW_LIVE_FLIGHTS_SQL),
        (feeds.aircraft_activity, live.AIRCRAFT_ACTIVITY_SQL),
        (feeds.latest_positions, live.LATEST_POSITIONS_SQL),
        (feeds.hourly_airborne_counts, live.HOURLY_AIRBORNE_COUNTS_SQL),
        (feeds.live_airline_activity, live.LIVE_AIRLINE_ACTIVITY_SQL),
        (feeds.state_poll_rejects, live.STATE_POLL_REJECTS_SQL),
        (feeds.weather_observations, weather.WEATHER_OBSERVATIONS_SQL),
        (feeds.weather_rejects, weather.WEATHER_REJECTS_SQL),
        (feeds.current_weather_rows, weather.CURRENT_WEATHER_SQL),
        (feeds.preview_weather, weather.PREVIEW_WEATHER_SQL),
        (feeds.weather_daily_conditions, weather.WEATHER_DAILY_CONDITIONS_SQL),
        (feeds.weather_coverage, weather.WEATHER_COVERAGE_SQL),
        (feeds.weather_lookup, weather.WEATHER_LOOKUP_SQL),
        (feeds.ingest_run_summary,
         enrich.ingest_run_summary_sql(live.LIVE_FLIGHTS_SQL, weather.WEATHER_OBSERVATIONS_SQL)),
    ]


@pytest.mark.parametrize("index", range(16))
def test_feed_jobs_match_reference_sql(spark, medium_dir, index):
    from duck import assert_same

    job, sql = _feed_oracles()[index]
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_distinct_aircraft_estimate_is_close(spark, medium_dir):
    from contrail.plans import feeds

    lv = feeds.live_flights(spark, medium_dir)
    exact = {r.d: r.n for r in lv.groupBy(F.to_date("fetched_at").alias("d")).agg(
        F.count_distinct("icao24").alias("n")).collect()}
    for r in live.approx_distinct_aircraft(lv).collect():
        n = exact[r.obs_date]
        assert (r.aircraft_estimate == n) if n < 100 else abs(r.aircraft_estimate - n) <= 0.05 * n


def test_decode_and_weather_join_match_reference_sql(spark, medium_dir):
    from contrail.operators import enrich
    from contrail.plans import feeds
    from duck import assert_same

    obs = weather.ACCEPTED_OBSERVATIONS_SQL
    assert_same(feeds.decode_state_vectors(spark, medium_dir), live.DECODE_STATE_VECTORS_SQL, medium_dir)
    assert_same(feeds.flight_weather_features(spark, medium_dir), enrich.flight_weather_features_sql(obs), medium_dir)
    assert_same(feeds.delay_by_weather_condition(spark, medium_dir), enrich.delay_by_weather_condition_sql(obs), medium_dir)
    assert_same(feeds.precipitation_delay_rates(spark, medium_dir), enrich.precipitation_delay_rates_sql(obs), medium_dir)


def test_rejected_calls_are_counted_while_the_job_runs(spark):
    from pyspark.sql import Observation

    watch = spark.createDataFrame([("AAA", 1.0, 2.0)], "airport_code string, lat double, lon double")
    counts = Observation("weather-counts-test")
    rows = weather.weather_observations(calls(spark, range(10)), watch, counts).collect()
    assert len(rows) == 5
    assert counts.get == {"accepted": 5, "rejected": 5}


def test_json_with_a_repeated_key_is_not_json(spark):
    bodies = ['{"time": 1, "time": 2, "states": []}', '{"time": 1, "states": []}']
    polls = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "poll_id bigint, fetched_at timestamp, body string")
    reasons = {r.poll_id: r.reason for r in live.state_poll_rejects(polls).collect()}
    assert reasons[0] == "not_json" != reasons[1]
