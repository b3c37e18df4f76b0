"""Jobs that build, lay out, load and publish stored tables.

Every job writes under the session's shared folder (``spark.checkpoint.dir``)
into fresh versioned folders and registers tables only after a successful
write, then returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import reduce
from itertools import accumulate
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.operators import delay_model as delays
from contrail.operators import features, summary, weather
from contrail.operators.staging import STAGE_FLIGHTS_SQL, label_raw_flights, stage_flights
from contrail.plans.catalog import load_once, replace_table, table_location
from contrail.plans.feeds import accepted_weather, live_flights, weather_observations
from contrail.plans.history import raw_flights, staged_flights
from contrail.schemas import LABELLED_FLIGHT_COLUMNS, LABELLED_FLIGHT_SCHEMA, WEATHER_COLUMNS, WEATHER_SCHEMA
from contrail.session import scratch_path, shared_dir
from contrail.sources.dimensions import read_dimension_csv
from contrail.sources.flight_files import load_flight_lines, read_flights_csv
from contrail.sources.jdbc import publish_tables
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

# Serving table that receives the delay summary.
SERVING_SUMMARY_TABLE = "mart_delay_summary"

# Embedded JDBC driver used for a serving database that lives in a folder.
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:10]


# ---------------------------------------------------------------- layouts

def flight_layout(writer: DataFrameWriter) -> DataFrameWriter:
    """Partition by year and month; bloom filters on the lookup codes."""
    return (
        writer.partitionBy("year", "month")
        .option("parquet.bloom.filter.enabled#airline", "true")
        .option("parquet.bloom.filter.enabled#origin_airport", "true")
        .option("parquet.bloom.filter.enabled#destination_airport", "true")
    )


def arrange_flights(labelled: DataFrame) -> DataFrame:
    """Distribute and sort labelled flights for the year/month layout, in one pass.

    A rebalance on (year, month) lets adaptive execution split a busy month
    over several tasks and merge small months, so files come out near the
    advisory size without a sampling pass over the input; rows are sorted by
    airline and origin within files, so min/max statistics skip the rest.
    """
    keys = ["year", "month", "airline", "origin_airport"]
    return labelled.hint("rebalance", "year", "month").sortWithinPartitions(*keys)


def read_flight_layout(spark: SparkSession, path: str) -> DataFrame:
    """A laid-out labelled flight table with its declared column types."""
    return spark.read.schema(LABELLED_FLIGHT_SCHEMA).parquet(path).select(*LABELLED_FLIGHT_COLUMNS)


def layout_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the labelled flight table partitioned by year and month, rows
    ordered by airline and origin within files; returns the table read back."""
    path = scratch_path(spark, "flights_layout")
    flight_layout(arrange_flights(label_raw_flights(raw_flights(spark, data_dir))).write).parquet(path)
    return read_flight_layout(spark, path)


def layout_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite weather observations partitioned by fetch date, sorted by airport
    and time within files; returns the observations read back."""
    path = scratch_path(spark, "weather_layout")
    obs = weather_observations(spark, data_dir).withColumn("fetch_date", F.to_date("fetched_at"))
    (
        obs.hint("rebalance", "fetch_date")
        .sortWithinPartitions("fetch_date", "airport_code", "fetched_at")
        .write.partitionBy("fetch_date").parquet(path)
    )
    return spark.read.schema(WEATHER_SCHEMA).parquet(path).select(*WEATHER_COLUMNS)


# ---------------------------------------------------------------- models

def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the summary table from one scan of the flights; return it ordered."""
    table = replace_table(
        spark, summary.delay_summary(staged_flights(spark, data_dir), ordered=False),
        f"mart_delay_summary_{_tag(data_dir)}", shared_dir(spark) + "/models",
    )
    return summary.order_summary(table)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the feature table in full and return it."""
    return replace_table(
        spark, features.flight_features(staged_flights(spark, data_dir)),
        f"int_flight_features_{_tag(data_dir)}", shared_dir(spark) + "/models",
    )


def refresh_models(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Rebuild the staging view, the feature table and the summary table in
    dependency order; report each model's row count.

    Each table is written to a new folder and swapped in only after its write
    succeeds, so a failed build leaves the previous table readable. ``flights``
    may be a loaded flight table, such as that of ``load_history``, to build
    from instead of the raw table in ``data_dir``.
    """
    tag = _tag(data_dir)
    location = shared_dir(spark) + "/models"
    staged = staged_flights(spark, data_dir) if flights is None else stage_flights(flights)
    staged.createOrReplaceTempView("stg_flights")
    staged = spark.table("stg_flights")
    feats = replace_table(spark, features.flight_features(staged), f"int_flight_features_{tag}", location)
    mart = replace_table(spark, summary.delay_summary(feats, ordered=False), f"mart_delay_summary_{tag}", location)
    counts = (
        staged.select(F.lit("stg_flights").alias("model"))
        .unionByName(feats.select(F.lit("int_flight_features").alias("model")))
        .unionByName(mart.select(F.lit("mart_delay_summary").alias("model")))
        .groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    )
    models = spark.createDataFrame(
        [("stg_flights",), ("int_flight_features",), ("mart_delay_summary",)], "model string"
    )
    return models.join(counts, "model", "left").select(
        "model", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered flights and both lists, build all models from the stored
    tables, copy the stored summary to the serving table, and report every table.

    Flights and lists are loaded once; models are built anew from the stored
    table before them. An empty summary leaves the serving table as it was.
    Returns (table_name, row_count, delayed_flights), the latter NULL for lists.
    """
    tag, location = f"warehouse_{_tag(data_dir)}", shared_dir(spark) + "/warehouse"

    def store(name: str, df: DataFrame) -> DataFrame:
        return replace_table(spark, df, f"{name}_{tag}", location)

    lists = {name: load_once(spark, f"{name}_{tag}", location, lambda s=source: read_table(spark, data_dir, s))[0]
             for name, source in (("airlines", "carriers"), ("airports", "airport_list"))}
    flights = load_flight_files(spark, data_dir)
    staged = store("stg_flights", stage_flights(flights))
    feats = store("int_flight_features", features.flight_features(staged))
    mart = store("mart_delay_summary", summary.delay_summary(feats, ordered=False))
    serving = f"serving_mart_delay_summary_{tag}"
    if not mart.isEmpty() or not spark.catalog.tableExists(serving):
        replace_table(spark, mart, serving, location)

    def held(name: str, table: DataFrame, delayed: str | None) -> DataFrame:
        total = F.lit(None) if delayed is None else F.coalesce(F.sum(delayed), F.lit(0))
        return table.agg(F.count("*").alias("row_count"), total.cast("bigint").alias("delayed_flights")).select(
            F.lit(name).alias("table_name"), "row_count", "delayed_flights")

    tables = [
        *(held(name, table, None) for name, table in lists.items()),
        held("flights", flights, "is_delayed"), held("stg_flights", staged, "is_delayed"),
        held("int_flight_features", feats, "is_delayed"), held("mart_delay_summary", mart, "delayed_flights"),
        held("serving.mart_delay_summary", spark.table(serving), "delayed_flights"),
    ]
    return reduce(DataFrame.unionByName, tables)


def delay_model(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Train the delay model on flights before ``cutoff``, save it, and score all others.

    The scored flights are stored; their log loss and ROC AUC are logged.
    """
    staged = staged_flights(spark, data_dir)
    past = F.coalesce(delays.before(cutoff), F.lit(False))
    model, scores = scratch_path(spark, "delay_model"), scratch_path(spark, "delay_scores")
    delays.train_delay_model(staged.where(past), model)
    delays.score_delays(staged.where(~past), model).select(
        "airline_iata", "flight_number", "tail_number", "origin_airport", "destination_airport",
        "year", "month", "day", "scheduled_hour", "is_delayed", "delay_probability").write.parquet(scores)
    scored = spark.read.parquet(scores)
    log.info("delay model %s: log loss %s, ROC AUC %s", model, *delays.model_quality(scored))
    return scored


def backtest_delay_model(spark: SparkSession, data_dir: str, first_month: dt.date = dt.date(2025, 7, 1),
                         parallelism: int = 4) -> DataFrame:
    """How well the delay model would have done in each month from ``first_month`` on.

    Every month is scored by a model trained on all earlier months alone. The
    flights are stored by month first, with their features, so a model reads only its own past. Months
    without flights, or without any before them, have no row. ``parallelism``
    months are judged at a time.
    """
    path = scratch_path(spark, "backtest")
    staged = delays.delay_features(staged_flights(spark, data_dir).select("year", "is_delayed", *delays.INPUTS))
    staged.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
    flights = spark.read.schema(staged.schema).parquet(path)
    counts = flights.groupBy("year", "month").agg(
        F.count("*").alias("n"), F.sum("is_delayed").alias("delayed")).orderBy("year", "month").collect()
    known = list(accumulate([0, *[month.n for month in counts]]))
    late = list(accumulate([0, *[month.delayed for month in counts]]))

    def judge(at: int) -> tuple:
        year, month, n, delayed = counts[at]
        past = (F.col("year") < year) | ((F.col("year") == year) & (F.col("month") < month))
        model = scratch_path(spark, "delay_model")
        delays.train_delay_model(flights.where(past), model)
        scored = delays.score_delays(flights.drop("features").where((F.col("year") == year) & (F.col("month") == month)), model)
        return (year, month, known[at], n, delayed, *delays.forecast_quality(scored, late[at] / known[at]))

    judged = [i for i, row in enumerate(counts) if i and (row.year, row.month) >= (first_month.year, first_month.month)]
    with ThreadPool(parallelism) as pool:  # a fit is many short jobs, which leave most of a cluster idle
        rows = pool.map(inheritable_thread_target(spark)(judge), judged, chunksize=1)
    return spark.createDataFrame(
        rows, "year int, month int, training_flights bigint, flights bigint, delayed_flights bigint, "
        "expected_delayed double, brier double, baseline_brier double, auc double")


def score_live_flights(spark: SparkSession, data_dir: str, model: str | None = None,
                       cutoff: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Delay probability of every live flight, by its airline and latest known schedule.

    ``model`` is the folder of a saved delay model; without it one is trained on
    the flights before ``cutoff`` and saved first.
    """
    staged = staged_flights(spark, data_dir)
    if model is None:
        model = scratch_path(spark, "delay_model")
        delays.train_delay_model(staged.where(delays.before(cutoff)), model)
    flights = delays.attach_schedule(live_flights(spark, data_dir), read_table(spark, data_dir, "carriers"), staged)
    return delays.score_delays(flights, model).select(
        "icao24", "callsign", "fetched_at", "airline_iata", "flight_number",
        "origin_airport", "destination_airport", "scheduled_hour", "delay_probability")


def publish_summary(spark: SparkSession, data_dir: str, url: str | None = None,
                    properties: dict[str, str] | None = None, table: str | None = None) -> DataFrame:
    """Copy the stored delay summary to the serving database and report the counts.

    ``table`` names the stored summary; without it the summary of ``data_dir``
    is built and stored first, so the served copy equals the stored one. Without ``url``, publishes to an embedded database in the shared folder.
    """
    if url is None:
        folder = scratch_path(spark, "serving").removeprefix("file:")
        url = f"jdbc:derby:{folder};create=true"
        properties = {"driver": DERBY_DRIVER}
    source = spark.table(table) if table else delay_summary(spark, data_dir)
    return publish_tables(spark, {SERVING_SUMMARY_TABLE: source}, url, properties or {})


# ---------------------------------------------------------------- loads

def load_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered flight CSV files into the labelled flight table, once.

    Parsing, labelling and the partitioned write are one job; the table is
    registered only after it succeeds, and a second call finds it and skips
    the load. The load profile is logged.
    """
    lines = read_table(spark, data_dir, "flight_csv_lines")
    name = f"flights_loaded_{_tag(data_dir)}"
    profile = Observation(f"load-{uuid.uuid4().hex[:8]}")
    _, loaded = load_once(
        spark, name, shared_dir(spark) + "/loads",
        lambda: observe_load_profile(arrange_flights(load_flight_lines(lines)), profile),
        flight_layout,
    )
    if loaded:
        log_load_profile(name, profile)
    return read_flight_layout(spark, table_location(spark, name))


def observe_load_profile(df: DataFrame, observation: Observation) -> DataFrame:
    """Record row count, mean departure delay and delayed count while ``df`` is written."""
    delay = F.col("departure_delay").cast("double")
    return df.observe(
        observation,
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(delay).alias("avg_departure_delay"),
        F.count(F.when(delay >= F.lit(15.0), 1)).alias("delayed_flights"),
    )


def log_load_profile(name: str, observation: Observation) -> None:
    """Log the profile gathered by ``observe_load_profile`` during the load."""
    m = observation.get
    log.info("loaded %s: %s rows, mean departure delay %s, %s delayed",
             name, m.get("total_rows"), m.get("avg_departure_delay"), m.get("delayed_flights"))


def load_history(spark: SparkSession, raw_dir: str, location: str, prefix: str = "") -> DataFrame:
    """Load the airline list, the airport list and the flight CSV files of
    ``raw_dir`` into tables, each once; lay out the labelled flights by
    year/month and log their profile and the table row counts.

    Expects ``airlines.csv``, ``airports.csv`` and ``flights*.csv``. Returns
    the labelled flight table.
    """
    for table, file in (("airlines", "airlines.csv"), ("airports", "airports.csv")):
        load_once(spark, f"{prefix}{table}", location,
                  lambda f=file: read_dimension_csv(spark, f"{raw_dir.rstrip('/')}/{f}"))
    name = f"{prefix}flights"
    profile = Observation(f"history-{uuid.uuid4().hex[:8]}")
    _, loaded = load_once(
        spark, name, location,
        lambda: observe_load_profile(
            arrange_flights(label_raw_flights(read_flights_csv(spark, f"{raw_dir.rstrip('/')}/flights*.csv"))),
            profile),
        flight_layout,
    )
    table = read_flight_layout(spark, table_location(spark, name))
    if loaded:
        log_load_profile(name, profile)
        for row in catalog_row_counts(spark, [f"{prefix}airlines", f"{prefix}airports", name]).collect():
            log.info("table %s: %s rows", row["table_name"], row["rows"])
    return table


def catalog_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Exact row count per catalog table; an unreadable table reports NULL."""
    return _row_counts(spark, {name: lambda n=name: spark.table(n) for name in names})


def _row_counts(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Count each table by itself, so that one that cannot be read leaves the others counted."""
    rows = []
    for name, read in tables.items():
        try:
            rows.append((name, read().count()))
        except Exception as error:
            log.warning("cannot read table %s: %s", name, error)
            rows.append((name, None))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def load_dimensions(spark: SparkSession, carriers_csv: str, airports_csv: str,
                    location: str) -> DataFrame:
    """Load the airline and airport CSV lists into tables, once each, and return
    (table_name, code, name) over both as loaded."""
    loaded = {}
    for table, path in (("carriers", carriers_csv), ("airport_list", airports_csv)):
        name = f"{table}_{_tag(location)}"
        df, _ = load_once(spark, name, location, lambda p=path: read_dimension_csv(spark, p))
        loaded[table] = df
    carriers = loaded["carriers"].select(
        F.lit("carriers").alias("table_name"), F.col("iata_code").alias("code"),
        F.col("airline_name").alias("name"),
    )
    airports = loaded["airport_list"].select(
        F.lit("airport_list").alias("table_name"), F.col("iata_code").alias("code"),
        F.col("airport").alias("name"),
    )
    return carriers.unionByName(airports)


def table_row_counts(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = ("flights", "carriers", "airport_list")) -> DataFrame:
    """Exact row count per table; an unreadable table reports NULL and the rest
    are still counted."""
    return _row_counts(spark, {name: lambda n=name: read_table(spark, data_dir, n) for name in tables})


# ---------------------------------------------------------------- weather

def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted watched observations into the current-weather table
    (one row per airport) and return the merged table."""
    name = f"current_weather_{_tag(data_dir)}"
    updates = accepted_weather(spark, data_dir)
    if spark.catalog.tableExists(name):
        current = spark.table(name)
    else:
        current = spark.createDataFrame([], updates.schema)
    merged = weather.merge_current_weather(current, updates)
    return replace_table(spark, merged, name, shared_dir(spark) + "/current")


__all__ = [
    "backtest_delay_model",
    "current_weather",
    "delay_model",
    "delay_summary",
    "flight_features",
    "layout_flights",
    "layout_weather",
    "load_dimensions",
    "load_flight_files",
    "publish_summary",
    "rebuild_warehouse",
    "refresh_models",
    "score_live_flights",
    "table_row_counts",
]


# Reference SQL (DuckDB) for the jobs above whose results SQL can state.

LOAD_DIMENSIONS_SQL = """
SELECT 'carriers' AS table_name, iata_code AS code, airline_name AS name FROM carriers
UNION ALL
SELECT 'airport_list', iata_code, airport FROM airport_list
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'flights' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM flights
UNION ALL SELECT 'carriers', CAST(COUNT(*) AS BIGINT) FROM carriers
UNION ALL SELECT 'airport_list', CAST(COUNT(*) AS BIGINT) FROM airport_list
"""

PUBLISH_SUMMARY_SQL = f"""
SELECT 'mart_delay_summary' AS table_name, CAST(COUNT(*) AS BIGINT) AS source_rows,
       COUNT(*) > 0 AS published, CAST(COUNT(*) AS BIGINT) AS serving_rows
FROM ({summary.DELAY_SUMMARY_SQL})
"""

REFRESH_MODELS_SQL = f"""
WITH s AS ({STAGE_FLIGHTS_SQL})
SELECT 'stg_flights' AS model, CAST(COUNT(*) AS BIGINT) AS rows FROM s
UNION ALL SELECT 'int_flight_features', CAST(COUNT(*) AS BIGINT) FROM s
UNION ALL SELECT 'mart_delay_summary', CAST(COUNT(*) AS BIGINT) FROM ({summary.DELAY_SUMMARY_SQL})
"""
