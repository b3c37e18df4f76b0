"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from contrail.__main__ import JOBS, main


def test_cli_writes_a_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["airline_summary", small_dir, "--show", "0", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["dimension", "dimension_value"]
    assert written.count() > 0


def test_cli_lists_every_job():
    assert {"delay_summary", "flight_features", "live_flights", "stream_weather"} <= set(JOBS)
