"""Labelling and cleaning of raw flight records.

``stage_flights`` is the cleaning model: one lazy ``filter().select()`` over the
raw table, so Catalyst inlines it into every consumer and pushes its filter
and column list into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import (
    DELAY_THRESHOLD_MIN,
    is_delayed,
    delay_minutes,
    scheduled_hour,
)
from contrail.schemas import FLIGHT_COLUMNS, STAGED_COLUMNS


def label_raw_flights(raw: DataFrame, threshold: float = DELAY_THRESHOLD_MIN) -> DataFrame:
    """Append ``is_delayed`` (tinyint) to every raw flight, cancelled ones too.

    1 when ``departure_delay`` is at least ``threshold`` minutes; a NULL delay
    counts as 0.
    """
    label = (F.coalesce(F.col("departure_delay"), F.lit(0.0)) >= F.lit(threshold)).cast("tinyint")
    return raw.select(*FLIGHT_COLUMNS, label.alias("is_delayed"))


def validity_rules() -> list[tuple[str, Column]]:
    """The staging rules in order, each as (name, condition that fails the rule).

    A NULL ``cancelled``, month or day fails its rule, like SQL ``WHERE``.
    """
    cancelled = F.col("cancelled")
    month = F.col("month")
    day = F.col("day")
    return [
        ("cancelled", cancelled.isNull() | (cancelled != 0)),
        ("year_null", F.col("year").isNull()),
        ("month_invalid", month.isNull() | ~month.between(1, 12)),
        ("day_invalid", day.isNull() | ~day.between(1, 31)),
    ]


def is_valid_flight() -> Column:
    """Non-cancelled, dated flight: cancelled = 0, year set, month 1-12, day 1-31.

    31 February, diverted flights and repeated rows all pass.
    """
    return (
        (F.col("cancelled") == 0)
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("day").between(1, 31)
    )


def valid_flights(raw: DataFrame) -> DataFrame:
    """Keep the flights that pass every staging rule."""
    return raw.filter(is_valid_flight())


def clean_flight_columns(raw: DataFrame, *more: Column) -> DataFrame:
    """Project raw flights to the 23 staged columns, and to ``more`` if given.

    Codes lose surrounding spaces only (tabs and case stay); date parts and
    flags become int; measures are widened to double.
    """
    def measure(name: str) -> Column:
        return F.col(name).cast("double")

    return raw.select(
        F.trim(F.col("airline")).alias("airline_iata"),
        F.col("flight_number"),
        F.trim(F.col("tail_number")).alias("tail_number"),
        F.trim(F.col("origin_airport")).alias("origin_airport"),
        F.trim(F.col("destination_airport")).alias("destination_airport"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        scheduled_hour("scheduled_departure").alias("scheduled_hour"),
        measure("departure_delay").alias("departure_delay_min"),
        measure("arrival_delay").alias("arrival_delay_min"),
        measure("taxi_out").alias("taxi_out_min"),
        measure("air_time").alias("air_time_min"),
        measure("distance").alias("distance_miles"),
        measure("weather_delay").alias("weather_delay_min"),
        measure("airline_delay").alias("airline_delay_min"),
        measure("late_aircraft_delay").alias("late_aircraft_delay_min"),
        measure("air_system_delay").alias("air_system_delay_min"),
        F.col("cancelled").cast("int").alias("is_cancelled"),
        F.col("diverted").cast("int").alias("is_diverted"),
        is_delayed("departure_delay").alias("is_delayed"),
        delay_minutes("departure_delay").alias("delay_minutes"),
        *more,
    )


def stage_flights(raw: DataFrame) -> DataFrame:
    """The cleaning model: valid, non-cancelled flights in the staged shape."""
    staged = clean_flight_columns(valid_flights(raw))
    return staged.select(*STAGED_COLUMNS)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Rows dropped by each staging rule (first failing rule wins) plus 'kept'.

    One global aggregate over the raw table; every rule appears, also with 0.
    """
    rules = validity_rules()
    reason = F.lit("kept")
    for name, fails in reversed(rules):
        reason = F.when(fails, F.lit(name)).otherwise(reason)
    tag = F.col("reason")
    counts = [F.count(F.when(tag == F.lit(name), 1)).alias(name) for name, _ in rules]
    counts.append(F.count(F.when(tag == F.lit("kept"), 1)).alias("kept"))
    names = [name for name, _ in rules] + ["kept"]
    wide = raw.select(reason.alias("reason")).agg(*counts)
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (rule, rows)")


# Reference SQL (DuckDB, over a view named ``flights``) used by the tests to
# check the Spark plans above.

STAGE_FLIGHTS_SQL = """
SELECT
    TRIM(airline) AS airline_iata,
    flight_number,
    TRIM(tail_number) AS tail_number,
    TRIM(origin_airport) AS origin_airport,
    TRIM(destination_airport) AS destination_airport,
    CAST(year AS INTEGER) AS year,
    CAST(month AS INTEGER) AS month,
    CAST(day AS INTEGER) AS day,
    CAST(day_of_week AS INTEGER) AS day_of_week,
    CAST(FLOOR(COALESCE(CAST(scheduled_departure AS DECIMAL(38, 10)), 0) / 100) AS INTEGER) AS scheduled_hour,
    CAST(departure_delay AS DOUBLE) AS departure_delay_min,
    CAST(arrival_delay AS DOUBLE) AS arrival_delay_min,
    CAST(taxi_out AS DOUBLE) AS taxi_out_min,
    CAST(air_time AS DOUBLE) AS air_time_min,
    CAST(distance AS DOUBLE) AS distance_miles,
    CAST(weather_delay AS DOUBLE) AS weather_delay_min,
    CAST(airline_delay AS DOUBLE) AS airline_delay_min,
    CAST(late_aircraft_delay AS DOUBLE) AS late_aircraft_delay_min,
    CAST(air_system_delay AS DOUBLE) AS air_system_delay_min,
    CAST(cancelled AS INTEGER) AS is_cancelled,
    CAST(diverted AS INTEGER) AS is_diverted,
    CASE WHEN departure_delay >= 15 THEN 1 ELSE 0 END AS is_delayed,
    GREATEST(COALESCE(CAST(departure_delay AS DOUBLE), 0.0), 0.0) AS delay_minutes
FROM flights
WHERE cancelled = 0
  AND year IS NOT NULL
  AND month BETWEEN 1 AND 12
  AND day BETWEEN 1 AND 31
"""

LABEL_RAW_FLIGHTS_SQL = """
SELECT *, CAST(CASE WHEN departure_delay >= 15 THEN 1 ELSE 0 END AS TINYINT) AS is_delayed
FROM flights
"""

STAGING_REJECTS_SQL = """
WITH tagged AS (
    SELECT CASE
        WHEN cancelled IS NULL OR cancelled <> 0 THEN 'cancelled'
        WHEN year IS NULL THEN 'year_null'
        WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month_invalid'
        WHEN day IS NULL OR day NOT BETWEEN 1 AND 31 THEN 'day_invalid'
        ELSE 'kept' END AS rule
    FROM flights
),
rules(rule) AS (VALUES ('cancelled'), ('year_null'), ('month_invalid'), ('day_invalid'), ('kept'))
SELECT r.rule, CAST(COUNT(t.rule) AS BIGINT) AS rows
FROM rules r LEFT JOIN tagged t ON t.rule = r.rule
GROUP BY r.rule
"""


def over_staged_sql(select: str, recursive: bool = False) -> str:
    """Prefix a DuckDB query with the staging model as the CTE ``stage_flights``."""
    keyword = "WITH RECURSIVE" if recursive else "WITH"
    return f"{keyword} stage_flights AS ({STAGE_FLIGHTS_SQL})\n{select}"
