"""Jobs over the landed live feeds (aircraft states, airport weather).

Each function takes a session and the folder holding the landed tables
(``state_polls``, ``weather_polls``, ``watch_airports``, ``carriers``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import enrich, live, traffic, weather
from contrail.plans.catalog import replace_table
from contrail.plans.history import staged_flights
from contrail.schemas import LIVE_FLIGHT_SCHEMA
from contrail.session import ensure_utc, shared_dir
from contrail.sources.tables import read_table

# Default "now" of the live-feed retention jobs: the end of the landed window.
DEFAULT_AS_OF = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def state_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed aircraft-state polls (hours and dates of these jobs are UTC)."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "state_polls")


def weather_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather calls (hours and dates of these jobs are UTC)."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "weather_polls")


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports whose weather is polled."""
    return read_table(spark, data_dir, "watch_airports")


def decode_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state vector of every distinct poll, typed, before filtering."""
    return live.decode_state_vectors(state_polls(spark, data_dir))


def state_poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that yield no state vectors, with the reason."""
    return live.state_poll_rejects(state_polls(spark, data_dir))


def live_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean airborne domestic flights inside the continental box."""
    return live.live_flights(state_polls(spark, data_dir))


def recent_live_flights(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        hours: int = live.RETENTION_HOURS) -> DataFrame:
    """Live flights no older than ``hours`` before ``as_of``."""
    return live.recent_live_flights(live_flights(spark, data_dir), as_of, hours)


def preview_live_flights(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n live flights in reading order."""
    return live.preview_live_flights(live_flights(spark, data_dir), n)


def aircraft_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last airborne sighting and poll count per aircraft."""
    return live.aircraft_activity(live_flights(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent airborne position of every aircraft."""
    return live.latest_positions(live_flights(spark, data_dir))


def aircraft_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two aircraft that fly close to each other in the same poll."""
    return traffic.aircraft_encounters(state_polls(spark, data_dir))


def live_flight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long gaps between sightings of each aircraft."""
    return live.live_flight_gaps(live_flights(spark, data_dir))


def live_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live flights with the latest weather at the nearest watched airport."""
    return enrich.live_flight_weather(live_flights(spark, data_dir), accepted_weather(spark, data_dir), watch_list(spark, data_dir))


def run_live_table(spark: SparkSession, polls: DataFrame, table: str, location: str,
                   hours: int = live.RETENTION_HOURS) -> DataFrame:
    """Take ``polls`` into the stored live table and report what each of them changed.

    The table keeps the flights of the last ``hours`` before its latest poll
    with flights, whichever call stored them. Polls that an earlier call took
    in are skipped, also if none of their flights is stored any more; the table
    ``<table>_polls`` remembers them.
    A backlog is taken in one go with the result of poll-by-poll runs. The
    new version of the table holds no expired rows and takes the old one's
    place once it is written. Returns the columns of ``live.retention_report``.
    """
    ensure_utc(spark)
    shared_dir(spark)
    fields = ["poll_id", *LIVE_FLIGHT_SCHEMA.names]
    kept = live.kept_states(polls).dropDuplicates(["poll_id", "pos"])
    new = live.stamp_live_flights(kept, "poll_id").select(*fields)
    runs = polls.select("poll_id", "fetched_at").distinct()
    stored, taken = spark.createDataFrame([], new.schema), f"{table}_polls"
    earlier = spark.table(taken) if spark.catalog.tableExists(taken) else runs.limit(0)
    if spark.catalog.tableExists(table):
        stored = spark.table(table).select(*fields)
        loaded = earlier.select("poll_id").union(stored.select("poll_id")).distinct()
        new, runs = new.join(loaded, "poll_id", "left_anti"), runs.join(loaded, "poll_id", "left_anti")
    rows = stored.unionByName(new).checkpoint()
    counts = rows.groupBy("poll_id", "fetched_at").agg(F.count("*").alias("rows_appended"))
    report = live.retention_report(
        runs.join(counts, ["poll_id", "fetched_at"], "full").select(
            "poll_id", "fetched_at", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended")), hours)
    report = report.join(runs, ["poll_id", "fetched_at"], "left_semi").checkpoint()
    latest = rows.agg(F.max("fetched_at")).first()[0]
    replace_table(spark, rows if latest is None else live.retain_recent(rows, latest, hours), table, location)
    replace_table(spark, earlier.select("poll_id", "fetched_at").union(report.select("poll_id", "fetched_at")), taken, location)
    return report


def live_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landed polls into a new live table; one row per poll with the rows appended, removed and stored."""
    return run_live_table(spark, state_polls(spark, data_dir), f"live_flights_{uuid.uuid4().hex[:12]}", shared_dir(spark) + "/live")


def hourly_airborne_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and observations per hour and airline prefix."""
    return live.hourly_airborne_counts(live_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct airborne aircraft per UTC day."""
    return live.approx_distinct_aircraft(live_flights(spark, data_dir))


def live_airline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live activity per callsign prefix, named from the airline list."""
    return live.live_airline_activity(live_flights(spark, data_dir), read_table(spark, data_dir, "carriers"))


def accepted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted watched observations with their call_id."""
    return weather.accepted_observations(weather_calls(spark, data_dir), watch_list(spark, data_dir))


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed observation per valid watched call."""
    return weather.weather_observations(weather_calls(spark, data_dir), watch_list(spark, data_dir))


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather calls that fail validation, with the first failed part."""
    return weather.weather_rejects(weather_calls(spark, data_dir))


def current_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted observation per watched airport (not stored)."""
    return weather.latest_observation(accepted_weather(spark, data_dir))


def preview_weather(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n observations by airport and time."""
    return weather.preview_weather(weather_observations(spark, data_dir), n)


def weather_lookup(spark: SparkSession, data_dir: str, airport_code: str | None = None,
                   start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Observations of one airport within [start, end].

    Without parameters: the smallest observed airport code over the first two
    days after its first observation.
    """
    obs = weather_observations(spark, data_dir)
    if airport_code is None or start is None or end is None:
        first = (
            obs.groupBy("airport_code").agg(F.min("fetched_at").alias("first"))
            .orderBy("airport_code").limit(1).collect()
        )
        if not first:
            return obs.limit(0)
        airport_code = first[0]["airport_code"]
        start = first[0]["first"]
        end = start + dt.timedelta(days=2)
    return weather.weather_lookup(obs, airport_code, start, end)


def weather_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather extremes and precipitation per watched airport."""
    return weather.weather_daily_conditions(weather_observations(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched airports fetched per hourly sweep."""
    return weather.weather_coverage(
        weather_calls(spark, data_dir), weather_observations(spark, data_dir), watch_list(spark, data_dir)
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, start and counts of each hourly ingestion run."""
    return enrich.ingest_run_summary(
        state_polls(spark, data_dir), weather_calls(spark, data_dir),
        live_flights(spark, data_dir), weather_observations(spark, data_dir),
    )


def flight_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged flight with its origin's weather in the departure hour."""
    return enrich.flight_weather_features(staged_flights(spark, data_dir), accepted_weather(spark, data_dir))


def delay_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate of flights by the origin's observed weather condition."""
    return enrich.delay_by_weather_condition(staged_flights(spark, data_dir), accepted_weather(spark, data_dir))


def precipitation_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, delay rates of departures in wet versus dry observed hours."""
    return enrich.precipitation_delay_rates(staged_flights(spark, data_dir), accepted_weather(spark, data_dir))
