"""Per-flight features: whole-history group statistics plus three buckets.

Plan shape: the six statistics come from one grouping-sets aggregate over the
staged flights, are checkpointed (they are small and reused six times), then
joined back to the staged rows with left equi-joins. Each statistics table is
broadcast only after its row count is checked; a table above the limit is
joined by shuffle, where adaptive execution splits a skewed hub key.

The statistics cover every staged row, including the row's own label and
later flights. Used as model inputs they leak the target; that matches the
feature definition and is left to the model builder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import distance_category, is_weekend, time_of_day
from contrail.operators.stats import STAT_KEYS, all_group_stats, grouping_id_of, split_group_stats
from contrail.operators.staging import over_staged_sql
from contrail.schemas import FEATURE_COLUMNS, STAGED_COLUMNS
from contrail.session import shared_dir

# Statistics tables up to this many rows are broadcast to the feature join.
FEATURE_BROADCAST_MAX_ROWS = 500_000


def add_buckets(df: DataFrame) -> DataFrame:
    """Add ``time_of_day``, ``is_weekend`` and ``distance_category``."""
    return df.withColumns({
        "time_of_day": time_of_day("scheduled_hour"),
        "is_weekend": is_weekend("day_of_week"),
        "distance_category": distance_category("distance_miles"),
    })


def flight_buckets(staged: DataFrame) -> DataFrame:
    """Every staged flight with its identifying columns and the three buckets."""
    return add_buckets(staged).select(
        "airline_iata", "origin_airport", "destination_airport", "year", "month",
        "day", "scheduled_hour", "day_of_week", "distance_miles",
        "time_of_day", "is_weekend", "distance_category",
    )


def _attach(staged: DataFrame, stats: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    side = F.broadcast(stats) if broadcast else stats
    return staged.join(side, on=keys, how="left")


def join_airline_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach airline_delay_rate and airline_avg_delay_min by airline_iata."""
    return _attach(staged, stats, ["airline_iata"], broadcast)


def join_origin_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach origin_delay_rate and origin_avg_delay_min by origin_airport."""
    return _attach(staged, stats, ["origin_airport"], broadcast)


def join_route_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach the four route statistics by (origin_airport, destination_airport)."""
    return _attach(staged, stats, ["origin_airport", "destination_airport"], broadcast)


def join_hour_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach hour_delay_rate by scheduled_hour."""
    return _attach(staged, stats, ["scheduled_hour"], broadcast)


def join_month_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach month_delay_rate by month."""
    return _attach(staged, stats, ["month"], broadcast)


def join_dow_stats(staged: DataFrame, stats: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach dow_delay_rate by day_of_week."""
    return _attach(staged, stats, ["day_of_week"], broadcast)


# The many-to-one left joins that attach each statistic, in feature order.
STAT_JOINS = {
    "airline": join_airline_stats,
    "origin": join_origin_stats,
    "route": join_route_stats,
    "hour": join_hour_stats,
    "month": join_month_stats,
    "dow": join_dow_stats,
}


def flight_features(staged: DataFrame,
                    broadcast_max_rows: int = FEATURE_BROADCAST_MAX_ROWS,
                    checkpoint_stats: bool = True) -> DataFrame:
    """The 37-column feature model: staged columns, 11 statistics, 3 buckets.

    Row count equals the staged row count (every join is many-to-one). A row
    whose key is NULL (for routes, either code) gets NULL for that group's
    statistics, because NULL never matches in an equi-join.
    """
    stats = all_group_stats(staged)
    if checkpoint_stats:
        shared_dir(staged.sparkSession)
        stats = stats.checkpoint(eager=True)
    sizes = {row["gid"]: row["count"] for row in stats.groupBy("gid").count().collect()}
    parts = split_group_stats(stats)

    joined = staged
    for name, keys in STAT_KEYS.items():
        small = sizes.get(grouping_id_of(keys), 0) <= broadcast_max_rows
        joined = STAT_JOINS[name](joined, parts[name], broadcast=small)
    return add_buckets(joined).select(*STAGED_COLUMNS, *FEATURE_COLUMNS)


# Reference SQL (DuckDB) for the buckets.

_BUCKETS_SQL = """
    CASE WHEN scheduled_hour BETWEEN 6 AND 9 THEN 'morning'
         WHEN scheduled_hour BETWEEN 10 AND 14 THEN 'midday'
         WHEN scheduled_hour BETWEEN 15 AND 19 THEN 'afternoon'
         ELSE 'evening' END AS time_of_day,
    CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN distance_miles < 500 THEN 'short'
         WHEN distance_miles < 1500 THEN 'medium'
         ELSE 'long' END AS distance_category"""

FLIGHT_BUCKETS_SQL = over_staged_sql(f"""
SELECT airline_iata, origin_airport, destination_airport, year, month, day,
       scheduled_hour, day_of_week, distance_miles, {_BUCKETS_SQL}
FROM stage_flights
""")
