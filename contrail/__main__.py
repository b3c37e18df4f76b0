"""Run one job over a data folder from the command line.

    python -m contrail delay_summary /data/ontime --show 20
    python -m contrail flight_features /data/ontime --output /data/out/features

``--master`` sets the Spark master (default: the session's configuration).
Writing jobs place their tables under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from contrail.plans import feeds, graphs, history, models
from contrail.session import build_session
from contrail.streaming import alerts, board
from contrail.streaming import jobs as streams

# Job name -> function of (spark, data_dir).
JOBS = {
    "stage_flights": history.stage_flights,
    "label_raw_flights": history.label_raw_flights,
    "staging_rejects": history.staging_rejects,
    "flight_features": models.flight_features,
    "delay_summary": models.delay_summary,
    "refresh_models": models.refresh_models,
    "publish_summary": models.publish_summary,
    "rebuild_warehouse": models.rebuild_warehouse,
    "delay_model": models.delay_model,
    "score_live_flights": models.score_live_flights,
    "backtest_delay_model": models.backtest_delay_model,
    "live_delay_board": board.live_delay_board,
    "lost_contact_alerts": alerts.lost_contact_alerts,
    "load_flight_files": models.load_flight_files,
    "layout_flights": models.layout_flights,
    "layout_weather": models.layout_weather,
    "table_row_counts": models.table_row_counts,
    "current_weather": models.current_weather,
    "load_profile": history.load_profile,
    "airline_stats": history.airline_stats,
    "origin_stats": history.origin_stats,
    "route_stats": history.route_stats,
    "hour_stats": history.hour_stats,
    "month_stats": history.month_stats,
    "dow_stats": history.dow_stats,
    "airline_summary": history.airline_summary,
    "airport_summary": history.airport_summary,
    "hour_summary": history.hour_summary,
    "month_summary": history.month_summary,
    "airline_summary_named": history.airline_summary_named,
    "airport_summary_located": history.airport_summary_located,
    "summary_reconciliation": history.summary_reconciliation,
    "flight_buckets": history.flight_buckets,
    "bucket_delay_rates": history.bucket_delay_rates,
    "daily_delay_trend": history.daily_delay_trend,
    "airline_month_delay": history.airline_month_delay,
    "monthly_airline_ranking": history.monthly_airline_ranking,
    "route_delay_trend": history.route_delay_trend,
    "delay_cause_breakdown": history.delay_cause_breakdown,
    "cancellation_rates": history.cancellation_rates,
    "duplicate_flight_report": history.duplicate_flight_report,
    "orphan_codes": history.orphan_codes,
    "busiest_routes": history.busiest_routes,
    "approx_delay_percentiles": history.approx_delay_percentiles,
    "flight_lookup": history.flight_lookup,
    "route_components": graphs.route_components,
    "hub_reach_legs": graphs.hub_reach_legs,
    "decode_state_vectors": feeds.decode_state_vectors,
    "state_poll_rejects": feeds.state_poll_rejects,
    "live_flights": feeds.live_flights,
    "recent_live_flights": feeds.recent_live_flights,
    "preview_live_flights": feeds.preview_live_flights,
    "aircraft_activity": feeds.aircraft_activity,
    "latest_positions": feeds.latest_positions,
    "hourly_airborne_counts": feeds.hourly_airborne_counts,
    "approx_distinct_aircraft": feeds.approx_distinct_aircraft,
    "live_airline_activity": feeds.live_airline_activity,
    "live_flight_weather": feeds.live_flight_weather,
    "live_table_retention": feeds.live_table_retention,
    "weather_observations": feeds.weather_observations,
    "weather_rejects": feeds.weather_rejects,
    "preview_weather": feeds.preview_weather,
    "weather_lookup": feeds.weather_lookup,
    "weather_daily_conditions": feeds.weather_daily_conditions,
    "weather_coverage": feeds.weather_coverage,
    "ingest_run_summary": feeds.ingest_run_summary,
    "flight_weather_features": feeds.flight_weather_features,
    "delay_by_weather_condition": feeds.delay_by_weather_condition,
    "precipitation_delay_rates": feeds.precipitation_delay_rates,
    "stream_live_flights": streams.stream_live_flights,
    "stream_weather": streams.stream_weather,
    "stream_current_weather": streams.stream_current_weather,
    "stream_flight_files": streams.stream_flight_files,
    "stream_hourly_airborne_counts": streams.stream_hourly_airborne_counts,
    "incremental_delay_summary": streams.incremental_delay_summary,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Run one job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
