"""A dashboard of every tracked aircraft: position, weather there, and probability of delay.

One stream takes in both live feeds. It keeps the latest position of each
aircraft and the weather that those positions can still need, each as a small
table with a version per batch. Merging is by time, so the order in which the
feeds land, and responses landed twice, change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import delay_model as delays
from contrail.operators import enrich, live, weather
from contrail.plans.history import staged_flights
from contrail.schemas import STATE_POLL_SCHEMA, WEATHER_POLL_SCHEMA
from contrail.session import scratch_path, shared_dir
from contrail.sources.tables import read_table, table_path
from contrail.streaming.jobs import DEFAULT_AS_OF, landed_stream, start_batches
from contrail.streaming.storage import committed_versions, delete_path

BOARD_COLUMNS = [
    "icao24", "callsign", "fetched_at", "latitude", "longitude", "airport_code", "observed_at", "temp_f",
    "wind_speed_mph", "weather_main", "airline_iata", "flight_number", "origin_airport", "destination_airport",
    "scheduled_hour", "delay_probability",
]


def needed_weather(observations: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Observations since ``cutoff`` and, for each airport, the last one before it; each once."""
    since = F.coalesce(F.col("fetched_at") >= F.lit(cutoff), F.lit(False))
    fields = ["fetched_at", "call_id", *[c for c in observations.columns if c not in ("fetched_at", "call_id", "airport_code")]]
    return observations.groupBy("airport_code", F.when(since, F.col("call_id")).alias("call"), since.alias("since")).agg(
        F.max(F.struct(*fields)).alias("latest")).select("airport_code", "latest.*")


def latest_schedules(staged: DataFrame, since: dt.date) -> DataFrame:
    """What ``delay_model.attach_schedule`` needs of ``staged`` for sightings from ``since`` on:
    each flight number's last flight before that date, and one flight for each later day."""
    later = F.when(~delays.before(since), delays.date_number())
    fields = ["year", "month", "day", "scheduled_hour", "origin_airport", "destination_airport", "distance_miles"]
    return staged.groupBy("airline_iata", "flight_number", later.alias("later")).agg(
        F.max(F.struct(*fields)).alias("last")).select("airline_iata", "flight_number", "last.*")


def delay_board(positions: DataFrame, observations: DataFrame, watch: DataFrame, carriers: DataFrame,
                schedules: DataFrame, model: str) -> DataFrame:
    """One row per position with its weather, schedule and delay probability; NULL where there is none."""
    around = enrich.live_flight_weather(positions, observations, watch).select(
        "icao24", "airport_code", "observed_at", "temp_f", "wind_speed_mph", "weather_main")
    scored = delays.score_delays(delays.attach_schedule(positions, carriers, schedules), model)
    return scored.join(around, "icao24", "left").select(BOARD_COLUMNS)


def start_delay_board_stream(polls: DataFrame, calls: DataFrame, watch: DataFrame, carriers: DataFrame,
                             schedules: DataFrame, model: str, target: str, checkpoint: str,
                             as_of: dt.datetime | None = None, hours: int = live.RETENTION_HOURS,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the tables ``positions``, ``weather`` and ``board`` under ``target`` current as both feeds land.

    Aircraft not seen for ``hours`` leave the tables with the next version,
    whichever run stored them. The time follows the clock unless ``as_of`` fixes
    it. Versions that this run wrote are deleted once two newer ones exist.
    """
    written: list[int] = []
    feeds = polls.withColumn("feed", F.lit("states")).unionByName(
        calls.withColumn("feed", F.lit("weather")), allowMissingColumns=True)

    def store(name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        path = f"{target}/{name}/version={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cutoff = live.retention_cutoff(as_of or dt.datetime.now(dt.timezone.utc), hours)
        rows = {
            "positions": live.latest_positions(live.stamp_live_flights(
                live.kept_states(batch.where("feed = 'states'").select(polls.columns)))),
            "weather": weather.accepted_observations(batch.where("feed = 'weather'").select(calls.columns), watch),
        }
        for name, new in rows.items():
            earlier = [v for v in committed_versions(spark, f"{target}/{name}") if v < batch_id]
            if earlier:
                rows[name] = new.unionByName(spark.read.schema(new.schema).parquet(f"{target}/{name}/version={earlier[-1]}"))
        recent = rows["positions"].where((F.col("fetched_at") >= F.lit(cutoff)) & F.col("icao24").isNotNull())
        positions = store("positions", live.latest_positions(recent), batch_id)
        observations = store("weather", needed_weather(rows["weather"], cutoff), batch_id)
        store("board", delay_board(positions, observations, watch, carriers, schedules, model), batch_id)
        written.append(batch_id)
        while len(written) > 2:
            old = written.pop(0)
            for name in ("board", "positions", "weather"):
                delete_path(spark, f"{target}/{name}/version={old}")

    shared_dir(polls.sparkSession)
    return start_batches(feeds, write_batch, checkpoint, trigger)


_BOARD = (
    "icao24 string, callsign string, fetched_at timestamp, latitude double, longitude double, airport_code string, "
    "observed_at timestamp, temp_f double, wind_speed_mph double, weather_main string, airline_iata string, "
    "flight_number int, origin_airport string, destination_airport string, scheduled_hour int, delay_probability double")


def read_delay_board(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of the board."""
    versions = committed_versions(spark, f"{target}/board")
    if not versions:
        return spark.createDataFrame([], _BOARD)
    return spark.read.schema(_BOARD).parquet(f"{target}/board/version={versions[-1]}")


def live_delay_board(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, model: str | None = None,
                     trained_before: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Stream both landed feeds into the delay board as of ``as_of`` and return it.

    ``model`` is the folder of a saved delay model; without it one is trained
    on the flights before ``trained_before`` and saved first.
    """
    root = scratch_path(spark, "delay_board")
    staged = staged_flights(spark, data_dir)
    if model is None:
        model = f"{root}/model"
        delays.train_delay_model(staged.where(delays.before(trained_before)), model)
    latest_schedules(staged, live.retention_cutoff(as_of).date()).write.parquet(f"{root}/schedules")
    start_delay_board_stream(
        landed_stream(spark, table_path(data_dir, "state_polls"), STATE_POLL_SCHEMA),
        landed_stream(spark, table_path(data_dir, "weather_polls"), WEATHER_POLL_SCHEMA),
        read_table(spark, data_dir, "watch_airports"), read_table(spark, data_dir, "carriers"),
        spark.read.parquet(f"{root}/schedules"), model, f"{root}/table", f"{root}/checkpoint", as_of).awaitTermination()
    return read_delay_board(spark, f"{root}/table")
