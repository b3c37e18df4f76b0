"""Jobs over the historical flight table in a data folder.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. The staged flights are never materialised:
every job inlines the cleaning model into its own plan, so the Parquet scan
sees the validity filter and reads only the columns that job needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import features, reports, staging, stats, summary, traffic
from contrail.session import ensure_utc
from contrail.sources.tables import read_table


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical flight table as loaded (31 columns)."""
    return read_table(spark, data_dir, "flights")


def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning model over the folder's flight table."""
    return staging.stage_flights(raw_flights(spark, data_dir))


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, non-cancelled flights in the 23-column staged shape, exposed as
    the always-current temporary view ``stg_flights``."""
    staged = staged_flights(spark, data_dir)
    staged.createOrReplaceTempView("stg_flights")
    return spark.table("stg_flights")


def label_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw flight with the delayed label, cancelled flights included."""
    return staging.label_raw_flights(raw_flights(spark, data_dir))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dropped by each staging rule, and the rows kept."""
    return staging.staging_rejects(raw_flights(spark, data_dir))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged flight with the arrival delay of its aircraft's previous flight."""
    return reports.aircraft_rotations(raw_flights(spark, data_dir))


def flights_aloft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights in the air at every five-minute mark, and how many of them left late."""
    ensure_utc(spark)
    return traffic.flights_aloft(raw_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often delays make passengers miss their onward flight, per airport and airline."""
    ensure_utc(spark)
    return traffic.missed_connections(raw_flights(spark, data_dir))


def delay_spreaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by the knock-on delay that began there."""
    return traffic.delay_spreaders(raw_flights(spark, data_dir))


def delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a route's delay rate changed to a lasting new level."""
    return traffic.delay_shifts(staged_flights(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity profile of the raw flight table."""
    return reports.load_profile(raw_flights(spark, data_dir))


def airline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history delay rate and mean departure delay per airline."""
    return stats.airline_stats(staged_flights(spark, data_dir))


def origin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history delay rate and mean departure delay per origin airport."""
    return stats.origin_stats(staged_flights(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and air-time statistics per directional route."""
    return stats.route_stats(staged_flights(spark, data_dir))


def hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per scheduled departure hour."""
    return stats.hour_stats(staged_flights(spark, data_dir))


def month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per calendar month, years pooled."""
    return stats.month_stats(staged_flights(spark, data_dir))


def dow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per day of week."""
    return stats.dow_stats(staged_flights(spark, data_dir))


def delay_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered four-dimension delay summary, computed in one scan."""
    return summary.delay_summary(staged_flights(spark, data_dir))


def airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the airline dimension."""
    return summary.dimension_summary(staged_flights(spark, data_dir), "airline")


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the origin-airport dimension."""
    return summary.dimension_summary(staged_flights(spark, data_dir), "airport")


def hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the scheduled-hour dimension."""
    return summary.dimension_summary(staged_flights(spark, data_dir), "hour")


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the month dimension, years pooled."""
    return summary.dimension_summary(staged_flights(spark, data_dir), "month")


def airline_summary_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline summary with the carrier's name."""
    return summary.summary_with_names(
        summary.dimension_summary(staged_flights(spark, data_dir), "airline"),
        read_table(spark, data_dir, "carriers"),
    )


def airport_summary_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-airport summary with the airport's name and coordinates."""
    return summary.summary_with_locations(
        summary.dimension_summary(staged_flights(spark, data_dir), "airport"),
        read_table(spark, data_dir, "airport_list"),
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every summary dimension accounts for its staged flights."""
    staged = staged_flights(spark, data_dir)
    return summary.summary_reconciliation(staged, summary.delay_summary(staged, ordered=False))


def flight_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day, weekend and distance buckets for every staged flight."""
    return features.flight_buckets(staged_flights(spark, data_dir))


def flight_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37-column feature model (not written anywhere)."""
    return features.flight_features(staged_flights(spark, data_dir))


def bucket_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by time of day, weekend flag and distance category."""
    return reports.bucket_delay_rates(staged_flights(spark, data_dir))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily staged flight counts and delay rate."""
    return reports.daily_delay_trend(staged_flights(spark, data_dir))


def airline_month_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per airline per calendar month, years kept apart."""
    return reports.airline_month_delay(staged_flights(spark, data_dir))


def monthly_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by delay rate within each calendar month."""
    return reports.monthly_airline_ranking(staged_flights(spark, data_dir))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay rate per route and its change from the previous month."""
    return reports.route_delay_trend(staged_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay per cause, per airline."""
    return reports.delay_cause_breakdown(staged_flights(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share of raw flights per airline, with counts by reason."""
    return reports.cancellation_rates(raw_flights(spark, data_dir))


def duplicate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows repeat another row exactly."""
    return reports.duplicate_flight_report(raw_flights(spark, data_dir))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by staged flights that the dimension lists do not know."""
    return reports.orphan_codes(
        staged_flights(spark, data_dir),
        read_table(spark, data_dir, "carriers"),
        read_table(spark, data_dir, "airport_list"),
    )


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k busiest directional routes with their delay rate."""
    return reports.busiest_routes(staged_flights(spark, data_dir), k)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile departure delay per airline."""
    return reports.approx_delay_percentiles(staged_flights(spark, data_dir))


def flight_lookup(spark: SparkSession, data_dir: str, airline: str | None = None,
                  origin: str | None = None, flight_date: dt.date | None = None) -> DataFrame:
    """Raw flights of one airline from one origin on one date.

    Without parameters, looks up the busiest (airline, origin, date) of the
    table, so the job always has something to find.
    """
    raw = raw_flights(spark, data_dir)
    if airline is None or origin is None or flight_date is None:
        key = reports.busiest_lookup_key(raw)
        if key is None:
            return reports.flight_lookup(raw.limit(0), "", "", dt.date(1970, 1, 1))
        airline, origin, flight_date = key
    return reports.flight_lookup(raw, airline, origin, flight_date)
