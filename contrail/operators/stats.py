"""Whole-history delay statistics over staged flights.

A *delay rate* is the mean of the 0/1 label over every row of a group; an
*average delay* is the mean of the signed departure delay, ignoring NULLs.
A NULL key forms its own group. All aggregates are partial + final hash
aggregates, so a hot key (a hub airport, a large carrier) is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.staging import over_staged_sql

# Grouping keys of the six statistics attached to every staged flight.
STAT_KEYS: dict[str, list[str]] = {
    "airline": ["airline_iata"],
    "origin": ["origin_airport"],
    "route": ["origin_airport", "destination_airport"],
    "hour": ["scheduled_hour"],
    "month": ["month"],
    "dow": ["day_of_week"],
}

# Every column used as a key by some statistic, in grouping_id bit order.
ALL_STAT_COLUMNS = [
    "airline_iata", "origin_airport", "destination_airport",
    "scheduled_hour", "month", "day_of_week",
]


def _rate() -> F.Column:
    return F.avg(F.col("is_delayed").cast("double"))


def _avg_delay() -> F.Column:
    return F.avg("departure_delay_min")


def airline_stats(staged: DataFrame) -> DataFrame:
    """Per airline: ``airline_delay_rate`` and ``airline_avg_delay_min``."""
    return staged.groupBy("airline_iata").agg(
        _rate().alias("airline_delay_rate"),
        _avg_delay().alias("airline_avg_delay_min"),
    )


def origin_stats(staged: DataFrame) -> DataFrame:
    """Per origin airport: ``origin_delay_rate`` and ``origin_avg_delay_min``."""
    return staged.groupBy("origin_airport").agg(
        _rate().alias("origin_delay_rate"),
        _avg_delay().alias("origin_avg_delay_min"),
    )


def route_stats(staged: DataFrame) -> DataFrame:
    """Per directional (origin, destination) route: rate, delay, air time, count."""
    return staged.groupBy("origin_airport", "destination_airport").agg(
        _rate().alias("route_delay_rate"),
        _avg_delay().alias("route_avg_delay_min"),
        F.avg("air_time_min").alias("route_avg_air_time_min"),
        F.count(F.lit(1)).alias("route_total_flights"),
    )


def hour_stats(staged: DataFrame) -> DataFrame:
    """Per scheduled departure hour: ``hour_delay_rate``."""
    return staged.groupBy("scheduled_hour").agg(_rate().alias("hour_delay_rate"))


def month_stats(staged: DataFrame) -> DataFrame:
    """Per calendar month, years pooled: ``month_delay_rate``."""
    return staged.groupBy("month").agg(_rate().alias("month_delay_rate"))


def dow_stats(staged: DataFrame) -> DataFrame:
    """Per day of week as stored: ``dow_delay_rate``."""
    return staged.groupBy("day_of_week").agg(_rate().alias("dow_delay_rate"))


def grouping_id_of(keys: list[str], columns: list[str] = ALL_STAT_COLUMNS) -> int:
    """The ``grouping_id()`` value of a grouping set over ``columns``.

    Bit i (counting from the most significant, i.e. the first column) is 1
    when that column is not part of the set.
    """
    gid = 0
    for name in columns:
        gid = (gid << 1) | (0 if name in keys else 1)
    return gid


def all_group_stats(staged: DataFrame) -> DataFrame:
    """All six statistics in one scan with ``GROUPING SETS``.

    One row per (statistic, key); ``gid`` tells the statistic apart, so a NULL
    key stays distinct from "not grouped by this column". The result is small
    (bounded by the number of distinct keys), so callers may persist it.
    """
    sets = [[F.col(c) for c in keys] for keys in STAT_KEYS.values()]
    return staged.groupingSets(sets, *ALL_STAT_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        _rate().alias("delay_rate"),
        _avg_delay().alias("avg_delay_min"),
        F.avg("air_time_min").alias("avg_air_time_min"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def split_group_stats(stats: DataFrame) -> dict[str, DataFrame]:
    """Split the fused statistics into the six per-key tables, named as joined."""
    def part(name: str) -> DataFrame:
        return stats.filter(F.col("gid") == F.lit(grouping_id_of(STAT_KEYS[name])))

    return {
        "airline": part("airline").select(
            "airline_iata",
            F.col("delay_rate").alias("airline_delay_rate"),
            F.col("avg_delay_min").alias("airline_avg_delay_min"),
        ),
        "origin": part("origin").select(
            "origin_airport",
            F.col("delay_rate").alias("origin_delay_rate"),
            F.col("avg_delay_min").alias("origin_avg_delay_min"),
        ),
        "route": part("route").select(
            "origin_airport", "destination_airport",
            F.col("delay_rate").alias("route_delay_rate"),
            F.col("avg_delay_min").alias("route_avg_delay_min"),
            F.col("avg_air_time_min").alias("route_avg_air_time_min"),
            F.col("total_flights").alias("route_total_flights"),
        ),
        "hour": part("hour").select("scheduled_hour", F.col("delay_rate").alias("hour_delay_rate")),
        "month": part("month").select("month", F.col("delay_rate").alias("month_delay_rate")),
        "dow": part("dow").select("day_of_week", F.col("delay_rate").alias("dow_delay_rate")),
    }


# Reference SQL (DuckDB) for the statistics, over the staged flights.

AIRLINE_STATS_SQL = over_staged_sql("""
SELECT airline_iata, AVG(CAST(is_delayed AS DOUBLE)) AS airline_delay_rate,
       AVG(departure_delay_min) AS airline_avg_delay_min
FROM stage_flights GROUP BY airline_iata
""")

ORIGIN_STATS_SQL = over_staged_sql("""
SELECT origin_airport, AVG(CAST(is_delayed AS DOUBLE)) AS origin_delay_rate,
       AVG(departure_delay_min) AS origin_avg_delay_min
FROM stage_flights GROUP BY origin_airport
""")

ROUTE_STATS_SQL = over_staged_sql("""
SELECT origin_airport, destination_airport,
       AVG(CAST(is_delayed AS DOUBLE)) AS route_delay_rate,
       AVG(departure_delay_min) AS route_avg_delay_min,
       AVG(air_time_min) AS route_avg_air_time_min,
       CAST(COUNT(*) AS BIGINT) AS route_total_flights
FROM stage_flights GROUP BY origin_airport, destination_airport
""")

HOUR_STATS_SQL = over_staged_sql("""
SELECT scheduled_hour, AVG(CAST(is_delayed AS DOUBLE)) AS hour_delay_rate
FROM stage_flights GROUP BY scheduled_hour
""")

MONTH_STATS_SQL = over_staged_sql("""
SELECT month, AVG(CAST(is_delayed AS DOUBLE)) AS month_delay_rate
FROM stage_flights GROUP BY month
""")

DOW_STATS_SQL = over_staged_sql("""
SELECT day_of_week, AVG(CAST(is_delayed AS DOUBLE)) AS dow_delay_rate
FROM stage_flights GROUP BY day_of_week
""")
