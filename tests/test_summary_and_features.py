"""Summary, statistics, features and reports against reference SQL and invariants."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from contrail.operators import features, reports, staging, stats
from contrail.plans import history
from duck import assert_same, rows
from flights_fixture import edge_flights, flight

ORACLES = [
    (history.airline_stats, stats.AIRLINE_STATS_SQL),
    (history.origin_stats, stats.ORIGIN_STATS_SQL),
    (history.route_stats, stats.ROUTE_STATS_SQL),
    (history.hour_stats, stats.HOUR_STATS_SQL),
    (history.month_stats, stats.MONTH_STATS_SQL),
    (history.dow_stats, stats.DOW_STATS_SQL),
    (history.flight_buckets, features.FLIGHT_BUCKETS_SQL),
    (history.daily_delay_trend, reports.DAILY_DELAY_TREND_SQL),
    (history.airline_month_delay, reports.AIRLINE_MONTH_DELAY_SQL),
    (history.bucket_delay_rates, reports.BUCKET_DELAY_RATES_SQL),
    (history.delay_cause_breakdown, reports.DELAY_CAUSE_BREAKDOWN_SQL),
    (history.cancellation_rates, reports.CANCELLATION_RATES_SQL),
    (history.duplicate_flight_report, reports.DUPLICATE_FLIGHT_REPORT_SQL),
    (history.load_profile, reports.LOAD_PROFILE_SQL),
    (history.orphan_codes, reports.ORPHAN_CODES_SQL),
    (history.busiest_routes, reports.BUSIEST_ROUTES_SQL),
    (history.flight_lookup, reports.FLIGHT_LOOKUP_SQL),
    (history.label_raw_flights, staging.LABEL_RAW_FLIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[job.__name__ for job, _ in ORACLES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_repeated_flights_are_found_by_a_narrow_key(spark):
    rows = [flight(), flight(), flight(departure_delay=-0.0), flight(departure_delay=float("nan")), flight(departure_delay=float("nan")),
            flight(departure_delay=None), flight(origin_airport="AB", destination_airport="C"), flight(origin_airport="A", destination_airport="BC"),
            flight(origin_airport=None, destination_airport=""), flight(origin_airport="", destination_airport=None)]
    report = reports.duplicate_flight_report(spark.createDataFrame(rows, edge_flights(spark).schema))
    assert tuple(report.first()) == (10, 7, 3)
    shuffled = re.findall(r"hashpartitioning\((.*?), \d+\)", report._jdf.queryExecution().executedPlan().toString())
    assert shuffled and not any("," in keys for keys in shuffled)  # whole rows as keys would stay in memory


def test_summary_is_ordered(spark, small_dir):
    rows = history.delay_summary_rows(spark, small_dir).collect()
    keys = [(r.dimension, -r.delay_rate_pct, r.dimension_value) for r in rows]
    assert keys == sorted(keys)


def test_features_keep_rows_and_null_key_features(spark):
    staged = staging.stage_flights(edge_flights(spark))
    out = features.flight_features(staged)
    assert out.count() == staged.count()
    assert len(out.columns) == 37
    null_airline = out.filter(F.col("airline_iata").isNull()).collect()
    assert len(null_airline) == 1 and null_airline[0].airline_delay_rate is None
    assert null_airline[0].origin_delay_rate is not None
    null_dest = out.filter(F.col("destination_airport").isNull()).collect()[0]
    assert null_dest.route_delay_rate is None and null_dest.route_total_flights is None
    null_dow = out.filter(F.col("day_of_week").isNull()).collect()[0]
    assert null_dow.dow_delay_rate is None and null_dow.is_weekend == 0


def test_features_fall_back_to_shuffle_join_when_stats_are_large(spark, small_dir):
    staged = history.staged_flights(spark, small_dir)
    broadcast = features.flight_features(staged)
    shuffled = features.flight_features(staged, broadcast_max_rows=0)
    assert rows(broadcast.toPandas()) == rows(shuffled.toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_reads_flights_once(spark, small_dir):
    plan = _plan(history.delay_summary_rows(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_feature_plan_broadcasts_statistics(spark, small_dir):
    plan = _plan(history.flight_feature_rows(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in plan


def test_staging_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(history.airline_stats(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cancelled)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "taxi_in" not in scan and "wheels_on" not in scan


def test_busiest_routes_rank_and_limit(spark, small_dir):
    rows = history.busiest_routes(spark, small_dir, k=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    counts = [r.route_total_flights for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_percentiles_within_rank_tolerance(spark, small_dir):
    staged = history.staged_flights(spark, small_dir)
    approx = {r.airline_iata: r for r in reports.approx_delay_percentiles(staged).collect()}
    delays = {}
    for r in staged.filter(F.col("airline_iata").isNotNull() & F.col("departure_delay_min").isNotNull()).collect():
        delays.setdefault(r.airline_iata, []).append(r.departure_delay_min)
    for code, values in delays.items():
        values.sort()
        n = len(values)
        row = approx[code]
        assert row.n == n
        for q, got in ((0.5, row.p50_delay_min), (0.9, row.p90_delay_min)):
            exact_rank = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_monthly_ranking_matches_sql(spark, medium_dir):
    assert_same(history.monthly_airline_ranking(spark, medium_dir), reports.MONTHLY_AIRLINE_RANKING_SQL, medium_dir)


def rows_of(df):
    return rows(df.toPandas())


def test_route_trend_matches_sql(spark, medium_dir):
    assert_same(history.route_delay_trend(spark, medium_dir), reports.ROUTE_DELAY_TREND_SQL, medium_dir)
