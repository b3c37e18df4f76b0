"""Alerts for aircraft that stay out of the live feed too long.

The stream stores when each aircraft was seen. After each batch it works out
anew, for the days that the batch can change, which sightings no other one
followed in time. Whether such a silence is an alert yet depends only on how far
the feed has come, so reading the alerts decides that. Polls may therefore land in
any order, and more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import live
from contrail.schemas import STATE_POLL_SCHEMA
from contrail.session import ensure_utc, scratch_path
from contrail.sources.tables import table_path
from contrail.streaming.jobs import fetch_day, landed_stream, overwrite_batches, parts_of, start_batches
from contrail.streaming.storage import partition_values, path_exists

_POSITION = "callsign string, latitude double, longitude double"
_SIGHTING = f"icao24 string, last_seen timestamp, {_POSITION}, day string, batch_id bigint"
_SILENCE = f"icao24 string, last_seen timestamp, alert_at timestamp, {_POSITION}, day string"
ALERT_COLUMNS = ["icao24", "last_seen", "alert_at", "callsign", "latitude", "longitude"]


def sightings(polls: DataFrame) -> DataFrame:
    """One row per aircraft and time at which a poll shows it, and one without an aircraft per time of a poll.

    Of several positions at one time the one with the greatest callsign, latitude and longitude is kept.
    """
    seen = live.stamp_live_flights(live.kept_states(polls)).where("icao24 IS NOT NULL")
    times = polls.select("fetched_at")
    return (
        seen.unionByName(times, allowMissingColumns=True).where("fetched_at IS NOT NULL")
        .groupBy("icao24", F.col("fetched_at").alias("last_seen"), fetch_day().alias("day"))
        .agg(F.max(F.struct("callsign", "latitude", "longitude")).alias("position"))
        .select("icao24", "last_seen", "position.*", "day")
    )


def _after(hours: int) -> Column:
    return F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours))


def silences(seen: DataFrame, hours: int) -> DataFrame:
    """The sightings after which an aircraft was not seen for ``hours``, the end of that time included."""
    positions = seen.where("icao24 IS NOT NULL").groupBy("icao24", "last_seen", "day").agg(
        F.max(F.struct("callsign", "latitude", "longitude")).alias("position"))
    following = F.lead("last_seen").over(Window.partitionBy("icao24").orderBy("last_seen"))
    return positions.withColumns({"alert_at": _after(hours), "following": following}).where(
        "following IS NULL OR following > alert_at").select("icao24", "last_seen", "alert_at", "position.*", "day")


def _days_around(days: list[str], back: int, ahead: int) -> list[str]:
    dates = [dt.date.fromisoformat(day) for day in days]
    return sorted({str(date + dt.timedelta(days=n)) for date in dates for n in range(-back, ahead + 1)})


def start_lost_contact_stream(polls: DataFrame, target: str, checkpoint: str, silence_hours: int = live.RETENTION_HOURS,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep the sightings and silences under ``target`` current as polls land.

    A new sighting can end silences that began up to ``silence_hours`` before it,
    so those days are worked out anew, and no others are read or written.
    """
    reach = -(-silence_hours // 24)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = parts_of(batch.where("fetched_at IS NOT NULL"), fetch_day())
        new = sightings(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_batches(new.hint("rebalance", "day"), f"{target}/sightings", "day", "batch_id")
        if not days:
            return
        changed = _days_around(days, reach, 0)
        seen = spark.read.schema(_SIGHTING).parquet(f"{target}/sightings").where(
            F.col("day").isin(_days_around(changed, 0, reach)) & (F.col("batch_id") <= batch_id))
        found = silences(seen, silence_hours).where(F.col("day").isin(changed))
        # a row without an aircraft for each day, so that a day left without silences is replaced too
        every_day = spark.createDataFrame([(day,) for day in changed], "day string")
        overwrite_batches(found.unionByName(every_day, allowMissingColumns=True).hint("rebalance", "day"),
                          f"{target}/silences", "day")

    return start_batches(polls, write_batch, checkpoint, trigger)


def read_lost_contacts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts raised so far: silences that were over before the latest poll, failed polls included."""
    if not path_exists(spark, f"{target}/silences"):
        return spark.createDataFrame([], _SILENCE).select(ALERT_COLUMNS)
    newest = max(partition_values(spark, f"{target}/sightings", "day", "*"))
    feed_time = spark.read.schema(_SIGHTING).parquet(f"{target}/sightings").where(F.col("day") == newest).agg(
        F.max("last_seen").alias("feed_time"))
    return spark.read.schema(_SILENCE).parquet(f"{target}/silences").where("icao24 IS NOT NULL").join(
        F.broadcast(feed_time), F.col("alert_at") < F.col("feed_time")).select(ALERT_COLUMNS)


def lost_contact_alerts(spark: SparkSession, data_dir: str, silence_hours: int = live.RETENTION_HOURS) -> DataFrame:
    """Stream the landed polls and return an alert, with the last known position, for each time
    an aircraft was out of the feed for ``silence_hours``."""
    ensure_utc(spark)
    root = scratch_path(spark, "lost_contacts")
    polls = landed_stream(spark, table_path(data_dir, "state_polls"), STATE_POLL_SCHEMA)
    start_lost_contact_stream(polls, f"{root}/table", f"{root}/checkpoint", silence_hours).awaitTermination()
    return read_lost_contacts(spark, f"{root}/table")
