"""Structured Streaming versions of the ingest and summary jobs.

Each stream reads landed files (Parquet) with a fixed schema, keeps a
checkpoint, and writes every micro-batch idempotently: output folders are
partitioned by ``batch_id`` and written with dynamic partition overwrite, so
a batch replayed after a restart replaces its own earlier output instead of
adding rows twice. Polls, calls and files landed again in a later batch are
skipped with a ledger of the ids each batch loaded: the batch's compact,
decoded rows are anti-joined with the ids of earlier batches, so raw response
bodies are never shuffled for de-duplication and no unbounded operator state
is kept.

The ``(spark, data_dir)`` functions at the end run a stream over a data
folder until all landed input is consumed (``availableNow``), then return the
resulting table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import live, summary, weather
from contrail.operators.staging import stage_flights
from contrail.operators.stats import grouping_id_of
from contrail.plans.catalog import replace_table
from contrail.schemas import (
    FLIGHT_CSV_LINE_SCHEMA,
    LABELLED_FLIGHT_COLUMNS,
    LABELLED_FLIGHT_SCHEMA,
    LIVE_FLIGHT_COLUMNS,
    LIVE_FLIGHT_SCHEMA,
    STATE_POLL_SCHEMA,
    SUMMARY_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_POLL_SCHEMA,
    WEATHER_SCHEMA,
)
from contrail.session import ensure_utc, scratch_path, shared_dir
from contrail.sources.flight_files import load_flight_lines
from contrail.sources.tables import read_table, table_path
from contrail.streaming.storage import committed_versions, delete_path, is_file, partition_values, path_exists

log = logging.getLogger(__name__)

# Text form of a fetch hour used as a partition value; sorts like the time.
HOUR_FORMAT = "yyyy-MM-dd-HH"

_BATCH = T.StructField("batch_id", T.LongType())


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path``: one file, or a folder of them.

    The session time zone is pinned to UTC, since fetch hours and dates are UTC.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):  # a stream's path must be a folder
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.load(path)


def start_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def overwrite_batches(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _observation(label: str) -> Observation:
    return Observation(f"{label}-{uuid.uuid4().hex[:8]}")


def _hour_key(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d-%H") if ts.tzinfo else ts.strftime("%Y-%m-%d-%H")


# ------------------------------------------------------------ id ledgers

def fetch_hour() -> Column:
    """The fetch hour of a landed poll or call as a partition value."""
    return F.coalesce(F.date_format("fetched_at", HOUR_FORMAT), F.lit("none"))


def fetch_day() -> Column:
    """The ledger partition of a landed poll or call: its fetch day, which copies share."""
    return F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("none"))


def parts_of(batch: DataFrame, part: Column) -> list[str]:
    """The ledger partitions that a batch touches."""
    return [row[0] for row in batch.select(part.alias("part")).distinct().collect()]


def read_ledger(spark: SparkSession, ledger: str, schema: str, batch_id: int, parts: list[str]) -> DataFrame:
    """What earlier batches recorded; only the partitions ``parts`` are read."""
    full = f"{schema}, part string, batch_id bigint"
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(ledger).filter(F.col("part").isin(parts) & (F.col("batch_id") < batch_id))


def skip_loaded(rows: DataFrame, ledger: str, key: str, batch_id: int, parts: list[str]) -> DataFrame:
    """``rows`` whose bigint ``key`` no earlier batch recorded in ``ledger``."""
    done = read_ledger(rows.sparkSession, ledger, f"{key} bigint", batch_id, parts)
    return rows.join(done.select(key), key, "left_anti")


def record_loaded(batch: DataFrame, ledger: str, key: str, batch_id: int) -> None:
    """Record the distinct ``key`` values of this batch in ``ledger`` (idempotent)."""
    rows = batch.select(key, fetch_day().alias("part")).distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_batches(rows, ledger, "part", "batch_id")


# ------------------------------------------------------------ running totals

def advance_totals(spark: SparkSession, root: str, batch_id: int, increments: DataFrame,
                   keys: list[str], sums: list[str]) -> str:
    """Write version ``batch_id`` of a running-total table and return its path.

    The version is the newest committed version below ``batch_id`` plus this
    batch's ``increments``, summed by ``keys``; a replayed batch therefore
    recomputes the same version. Each version holds one row per key, so the
    work per batch does not grow with the number of batches.
    """
    earlier = [v for v in committed_versions(spark, root) if v < batch_id]
    previous = f"{root}/version={earlier[-1]}" if earlier else None
    parts = increments.select(*keys, *sums)
    if previous is not None:
        parts = spark.read.parquet(previous).select(*keys, *sums).unionByName(parts)
    totals = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    path = f"{root}/version={batch_id}"
    totals.write.mode("overwrite").parquet(path)
    return path


# ------------------------------------------------------------ live flights

LIVE_TABLE_SCHEMA = T.StructType(
    LIVE_FLIGHT_SCHEMA.fields + [T.StructField("fetch_hour", T.StringType()), _BATCH]
)


def append_live_flights(rows: DataFrame, target: str, batch_id: int) -> None:
    """Append one batch of live flights under (fetch_hour, batch_id) partitions.

    Re-running the same batch id replaces that batch's files, so a replay
    after a restart adds nothing twice.
    """
    stamped = rows.withColumns({
        "fetch_hour": F.date_format("fetched_at", HOUR_FORMAT),
        "batch_id": F.lit(batch_id).cast("bigint"),
    }).hint("rebalance", "fetch_hour")
    overwrite_batches(stamped, target, "fetch_hour", "batch_id")


def start_live_flights_stream(polls: DataFrame, target: str, checkpoint: str,
                              as_of: dt.datetime | None = None, hours: int = live.RETENTION_HOURS,
                              trigger: dict | None = None, ledger: str | None = None) -> StreamingQuery:
    """Append decoded live flights to ``target``, partitioned by fetch hour.

    Flights that are expired when they land are not stored. After each non-empty batch, hour partitions written by this run that lie
    wholly before the retention cutoff are dropped; readers also hide expired
    rows (see ``read_live_table``). The cutoff follows the clock unless
    ``as_of`` fixes it. A batch without usable rows changes nothing.
    """
    written: set[tuple[str, int]] = set()
    ledger = ledger or f"{target}_polls"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = skip_loaded(live.kept_states(batch), ledger, "poll_id", batch_id, parts_of(batch, fetch_day()))
        cutoff = live.retention_cutoff(as_of or dt.datetime.now(dt.timezone.utc), hours)
        kept = kept.filter(F.col("fetched_at") >= F.lit(cutoff)).dropDuplicates(["poll_id", "pos"])
        append_live_flights(live.stamp_live_flights(kept), target, batch_id)
        record_loaded(batch, ledger, "poll_id", batch_id)
        new = partition_values(spark, target, "fetch_hour", f"batch_id={batch_id}")
        if not new:
            return
        written.update((hour, batch_id) for hour in new)
        expired_before = _hour_key(cutoff - dt.timedelta(hours=1))
        for hour, bid in sorted(written):
            if hour <= expired_before:
                delete_path(spark, f"{target}/fetch_hour={hour}/batch_id={bid}")
                written.discard((hour, bid))

    return start_batches(polls, write_batch, checkpoint, trigger)


def read_live_table(spark: SparkSession, target: str, as_of: dt.datetime,
                    hours: int = live.RETENTION_HOURS) -> DataFrame:
    """The live table as of ``as_of``: rows at or after the cutoff only.

    The hour predicate prunes expired partitions before any file is read.
    """
    if not path_exists(spark, target):
        return spark.createDataFrame([], LIVE_FLIGHT_SCHEMA)
    cutoff = live.retention_cutoff(as_of, hours)
    return (
        spark.read.schema(LIVE_TABLE_SCHEMA).parquet(target)
        .filter(F.col("fetch_hour") >= F.lit(_hour_key(cutoff)))
        .filter(F.col("fetched_at") >= F.lit(cutoff))
        .select(*LIVE_FLIGHT_COLUMNS)
    )


# ------------------------------------------------------------ weather

WEATHER_TABLE_SCHEMA = T.StructType(
    WEATHER_SCHEMA.fields + [T.StructField("fetch_date", T.DateType()), _BATCH]
)


def append_weather(rows: DataFrame, target: str, batch_id: int) -> None:
    """Append one batch of observations under (fetch_date, batch_id) partitions,
    rows sorted by airport and time within files; idempotent per batch id."""
    stamped = rows.withColumns({
        "fetch_date": F.to_date("fetched_at"),
        "batch_id": F.lit(batch_id).cast("bigint"),
    }).hint("rebalance", "fetch_date").sortWithinPartitions("fetch_date", "airport_code", "fetched_at")
    overwrite_batches(stamped, target, "fetch_date", "batch_id")


def start_weather_stream(calls: DataFrame, watch: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None, ledger: str | None = None) -> StreamingQuery:
    """Append accepted watched observations to ``target`` partitioned by fetch
    date, sorted by airport and time within files; log rejected calls per batch."""
    ledger = ledger or f"{target}_calls"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        obs = _observation("weather")
        fresh = skip_loaded(batch.select("call_id", "airport_code", "fetched_at", "body"), ledger, "call_id", batch_id,
                            parts_of(batch, fetch_day()))
        append_weather(weather.weather_observations(fresh, watch, obs), target, batch_id)
        record_loaded(batch, ledger, "call_id", batch_id)
        metrics = obs.get
        log.info("weather batch %s: %s accepted, %s rejected", batch_id,
                 metrics.get("accepted"), metrics.get("rejected"))

    return start_batches(calls, write_batch, checkpoint, trigger)


def read_weather_table(spark: SparkSession, target: str) -> DataFrame:
    """All stored observations (nothing expires)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], WEATHER_SCHEMA)
    return spark.read.schema(WEATHER_TABLE_SCHEMA).parquet(target).select(*WEATHER_COLUMNS)


# ------------------------------------------------------------ current weather

def read_current_weather(spark: SparkSession, target: str, below: int | None = None) -> DataFrame | None:
    """The newest committed version of the current-weather table (optionally
    the newest below version ``below``), or None when there is none."""
    versions = [v for v in committed_versions(spark, target) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(f"{target}/version={versions[-1]}")


def start_current_weather_stream(calls: DataFrame, watch: DataFrame, target: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch's accepted observations into the current table by airport.

    Version N of the table is the merge of version < N with batch N, so a
    replayed batch recomputes the same version, and a late call with an older
    fetched_at never replaces a newer observation.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = weather.accepted_observations(batch, watch)
        previous = read_current_weather(spark, target, below=batch_id)
        if previous is None:
            merged = weather.latest_observation(updates)
        else:
            merged = weather.merge_current_weather(previous, updates)
        merged.write.mode("overwrite").parquet(f"{target}/version={batch_id}")

    return start_batches(calls, write_batch, checkpoint, trigger)


# ------------------------------------------------------------ flight files

_LINE = "file_name string, line_no bigint, line string"


def _file_part() -> Column:
    """The ledger partition of a file's lines."""
    return F.format_string("%03d", F.pmod(F.xxhash64("file_name"), F.lit(256)))


def take_lines(batch: DataFrame, ledger: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The lines that can be parsed now, and the rows that the ledger gets for this batch.

    A file's lines may arrive in any order and over several batches. Lines
    whose header has not arrived wait in the ledger with their text; the batch
    that brings the header takes them. Every line is taken once. The first
    result also holds the header of each file in it.
    """
    spark, parts = batch.sparkSession, parts_of(batch, _file_part())
    earlier = read_ledger(spark, ledger, _LINE, batch_id, parts)
    new = batch.select("file_name", F.col("line_no").cast("bigint"), "line").dropDuplicates(["file_name", "line_no"])
    new = new.join(earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    names = new.select("file_name").distinct()
    brought = new.filter("line_no = 1")
    headers = brought.unionByName(earlier.filter("line_no = 1").select(brought.columns).join(names, "file_name", "left_semi"))
    known = new.join(headers.select("file_name", F.lit(True).alias("known")), "file_name", "left")
    waited = earlier.filter("line_no > 1 AND line IS NOT NULL").join(brought.select("file_name"), "file_name", "left_semi")
    ready = headers.unionByName(known.filter("known AND line_no > 1").select(headers.columns)).unionByName(
        waited.select(headers.columns))
    text = F.when(F.col("known").isNull() | (F.col("line_no") == 1), F.col("line"))
    entries = known.select("file_name", "line_no", text.alias("line"), _file_part().alias("part"),
                           F.lit(batch_id).cast("bigint").alias("batch_id"))
    return ready, entries


def start_flight_files_stream(lines: DataFrame, target: str, ledger: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Load newly landed lines of flight CSV files into the labelled flight table.

    Each batch's rows are written in one job into (year, month, batch_id)
    partitions, then its lines go to the ledger, which keeps a line landed
    again from being loaded twice (see ``take_lines``).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ready, entries = take_lines(batch, ledger, batch_id)
        rows = load_flight_lines(ready.checkpoint()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows = rows.hint("rebalance", "year", "month").sortWithinPartitions(
            "year", "month", "airline", "origin_airport")
        overwrite_batches(rows, target, "year", "month", "batch_id")
        overwrite_batches(entries, ledger, "part", "batch_id")

    shared_dir(lines.sparkSession)
    return start_batches(lines, write_batch, checkpoint, trigger)


def read_flight_table(spark: SparkSession, target: str) -> DataFrame:
    """The labelled flight table written by the flight-file stream."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], LABELLED_FLIGHT_SCHEMA)
    schema = T.StructType(LABELLED_FLIGHT_SCHEMA.fields + [_BATCH])
    return spark.read.schema(schema).parquet(target).select(*LABELLED_FLIGHT_COLUMNS)


_DIMENSION_KEYS = ["airline_iata", "origin_airport", "scheduled_hour", "month"]


def summary_partials(staged: DataFrame) -> DataFrame:
    """Additive sums per (dimension, key) from which the summary is rebuilt."""
    agg = staged.groupingSets([[F.col(k)] for k in _DIMENSION_KEYS], *_DIMENSION_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("is_delayed").cast("bigint").alias("delayed"),
        F.sum("departure_delay_min").alias("delay_sum"),
        F.count("departure_delay_min").alias("delay_n"),
    )
    dimension, value = None, None
    for (name, key) in summary.SUMMARY_DIMENSIONS:
        hit = F.col("gid") == F.lit(grouping_id_of([key], _DIMENSION_KEYS))
        text = F.col(key).cast("string")
        dimension = F.when(hit, F.lit(name)) if dimension is None else dimension.when(hit, F.lit(name))
        value = F.when(hit, text) if value is None else value.when(hit, text)
    return agg.select(
        dimension.alias("dimension"), value.alias("dimension_value"), "n", "delayed", "delay_sum", "delay_n"
    ).filter(F.col("dimension_value").isNotNull())


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The rounded six-column summary from additive partial sums."""
    from contrail.functions.expressions import round_decimal

    totals = partials.groupBy("dimension", "dimension_value").agg(
        F.sum("n").cast("bigint").alias("total_flights"),
        F.sum("delayed").cast("bigint").alias("delayed_flights"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
    )
    rate = F.col("delayed_flights").cast("double") / F.col("total_flights").cast("double")
    avg = F.when(F.col("delay_n") > 0, F.col("delay_sum") / F.col("delay_n").cast("double"))
    return totals.select(
        "dimension", "dimension_value", "total_flights", "delayed_flights",
        round_decimal(rate * F.lit(100.0)).alias("delay_rate_pct"),
        round_decimal(avg).alias("avg_delay_min"),
    )


def start_incremental_summary_stream(lines: DataFrame, totals_path: str, ledger: str,
                                     summary_table: str, summary_location: str, checkpoint: str,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the delay summary current as flight files land.

    Each batch adds the additive sums of its new lines to a running-total
    table (one row per dimension value), then the rounded summary is rebuilt
    from those totals and swapped in.
    """
    keys = ["dimension", "dimension_value"]
    sums = ["n", "delayed", "delay_sum", "delay_n"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ready, entries = take_lines(batch, ledger, batch_id)
        increments = summary_partials(stage_flights(load_flight_lines(ready.checkpoint())))
        current = advance_totals(spark, totals_path, batch_id, increments, keys, sums)
        overwrite_batches(entries, ledger, "part", "batch_id")
        replace_table(spark, summary_from_partials(spark.read.parquet(current)), summary_table, summary_location)

    shared_dir(lines.sparkSession)
    return start_batches(lines, write_batch, checkpoint, trigger)


# ------------------------------------------------------------ hourly counts

_SEEN = "hour_start timestamp, airline_icao string, icao24 string, observations bigint, hour_key string, batch_id bigint"
_HOURLY = "hour_start timestamp, airline_icao string, aircraft bigint, observations bigint"


def start_hourly_counts_stream(polls: DataFrame, seen_path: str, result_path: str, checkpoint: str,
                               trigger: dict | None = None, ledger: str | None = None) -> StreamingQuery:
    """Maintain distinct aircraft and observations per (hour, airline prefix).

    Each batch stores its rows per (hour, prefix, aircraft) and then counts its
    own hours anew from all batches so far. Only those hours are read and
    replaced, so a late poll still counts in its hour and the work of a batch
    does not grow with the history.
    """
    ledger = ledger or f"{result_path}_polls"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hours = parts_of(batch, fetch_hour())
        kept = skip_loaded(live.kept_states(batch), ledger, "poll_id", batch_id, parts_of(batch, fetch_day()))
        seen = (
            live.stamp_live_flights(kept.dropDuplicates(["poll_id", "pos"]))
            .groupBy(F.date_trunc("hour", "fetched_at").alias("hour_start"), "airline_icao", "icao24")
            .agg(F.count(F.lit(1)).alias("observations"))
            .withColumns({"hour_key": F.date_format("hour_start", HOUR_FORMAT), "batch_id": F.lit(batch_id).cast("bigint")})
        )
        overwrite_batches(seen, seen_path, "hour_key", "batch_id")
        overwrite_batches(hourly_counts(batch.sparkSession, seen_path, batch_id, hours), result_path, "hour_key")
        record_loaded(batch, ledger, "poll_id", batch_id)

    return start_batches(polls, write_batch, checkpoint, trigger)


def hourly_counts(spark: SparkSession, seen_path: str, batch_id: int, hours: list[str]) -> DataFrame:
    """Counts of ``hours`` from what the batches up to ``batch_id`` have stored."""
    seen = spark.read.schema(_SEEN).parquet(seen_path)
    return seen.filter(F.col("hour_key").isin(hours) & (F.col("batch_id") <= batch_id)).groupBy(
        "hour_key", "hour_start", "airline_icao").agg(
        F.count_distinct("icao24").alias("aircraft"), F.sum("observations").alias("observations"))


def read_hourly_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The counts kept by ``start_hourly_counts_stream``."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], _HOURLY)
    return spark.read.schema(f"{_HOURLY}, hour_key string").parquet(result_path).drop("hour_key")


# ------------------------------------------------------------ jobs over a data folder

DEFAULT_AS_OF = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def _run(query: StreamingQuery) -> None:
    """Wait until a stream has consumed what has landed; its error is raised."""
    query.awaitTermination()


def _landed(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return landed_stream(spark, table_path(data_dir, name), schema)


def stream_live_flights(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream the landed polls into the live table; return the rows retained as of ``as_of``."""
    root = scratch_path(spark, "live_stream")
    polls = _landed(spark, data_dir, "state_polls", STATE_POLL_SCHEMA)
    _run(start_live_flights_stream(polls, f"{root}/table", f"{root}/checkpoint", as_of))
    return read_live_table(spark, f"{root}/table", as_of)


def stream_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed weather calls into the observation table; return it."""
    root = scratch_path(spark, "weather_stream")
    calls = _landed(spark, data_dir, "weather_polls", WEATHER_POLL_SCHEMA)
    watch = read_table(spark, data_dir, "watch_airports")
    _run(start_weather_stream(calls, watch, f"{root}/table", f"{root}/checkpoint"))
    return read_weather_table(spark, f"{root}/table")


def stream_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather calls into the current-weather table; return the final version."""
    root = scratch_path(spark, "current_stream")
    calls = _landed(spark, data_dir, "weather_polls", WEATHER_POLL_SCHEMA)
    watch = read_table(spark, data_dir, "watch_airports")
    _run(start_current_weather_stream(calls, watch, f"{root}/table", f"{root}/checkpoint"))
    current = read_current_weather(spark, f"{root}/table")
    if current is None:
        none = spark.createDataFrame([], WEATHER_POLL_SCHEMA)
        return weather.latest_observation(weather.accepted_observations(none, watch))
    return current


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed flight CSV lines into the labelled flight table; return it."""
    root = scratch_path(spark, "flight_files_stream")
    lines = _landed(spark, data_dir, "flight_csv_lines", FLIGHT_CSV_LINE_SCHEMA)
    _run(start_flight_files_stream(lines, f"{root}/table", f"{root}/ledger", f"{root}/checkpoint"))
    return read_flight_table(spark, f"{root}/table")


def incremental_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed flight CSV lines into a continuously replaced delay summary."""
    root = scratch_path(spark, "summary_stream")
    name = f"stream_summary_{uuid.uuid4().hex[:8]}"
    lines = _landed(spark, data_dir, "flight_csv_lines", FLIGHT_CSV_LINE_SCHEMA)
    _run(start_incremental_summary_stream(
        lines, f"{root}/totals", f"{root}/ledger", name, f"{root}/tables", f"{root}/checkpoint"))
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], summary_schema())
    return summary.order_summary(spark.table(name)).select(*SUMMARY_COLUMNS)


def stream_hourly_airborne_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed polls into per-hour, per-prefix airborne counts; return them."""
    root = scratch_path(spark, "hourly_stream")
    polls = _landed(spark, data_dir, "state_polls", STATE_POLL_SCHEMA)
    _run(start_hourly_counts_stream(polls, f"{root}/seen", f"{root}/counts", f"{root}/checkpoint"))
    return read_hourly_counts(spark, f"{root}/counts")


def summary_schema() -> T.StructType:
    """Schema of the six-column delay summary."""
    return T.StructType([
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("delayed_flights", T.LongType()),
        T.StructField("delay_rate_pct", T.DoubleType()),
        T.StructField("avg_delay_min", T.DoubleType()),
    ])
