"""CSV-line loading, dimension loading, tables, layouts and publishing."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.functions.expressions import CSV_NULL_TOKENS
from contrail.plans import models
from contrail.schemas import FLIGHT_FIELDS, LABELLED_FLIGHT_COLUMNS
from duck import rows

HEADER = ",".join(n.upper() for n, _ in FLIGHT_FIELDS)


def brute_force(lines: list[tuple[str, int, str]]) -> pd.DataFrame:
    """Parse the lines with Python's csv module, file by file."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, no, text in lines:
        files.setdefault(name, []).append((no, text))
    out = []
    for name, items in files.items():
        items.sort()
        header = [h.strip().lower().replace(" ", "_") for h in next(csv.reader([items[0][1]]))]
        for _, text in items[1:]:
            fields = next(csv.reader(io.StringIO(text)))
            record = {}
            for col, kind in FLIGHT_FIELDS:
                raw = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                if raw is None or raw == "" or raw in CSV_NULL_TOKENS:
                    record[col] = None
                elif kind.typeName() in ("byte", "short", "integer"):
                    record[col] = int(float(raw))
                elif kind.typeName() == "float":
                    record[col] = float(raw)
                else:
                    record[col] = raw
            delay = record["departure_delay"]
            record["is_delayed"] = 1 if delay is not None and delay >= 15 else 0
            out.append(record)
    return pd.DataFrame(out, columns=LABELLED_FLIGHT_COLUMNS)


def test_load_flight_files_matches_brute_force_and_loads_once(spark, small_dir):
    first = models.load_flight_files(spark, small_dir)
    lines = pq.read_table(os.path.join(small_dir, "flight_csv_lines.parquet")).to_pylist()
    expected = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in lines])
    assert rows(first.toPandas()) == rows(expected)
    assert dict(first.dtypes)["year"] == "smallint" and dict(first.dtypes)["is_delayed"] == "tinyint"
    again = models.load_flight_files(spark, small_dir)
    assert again.count() == first.count()


def test_layout_partitions_and_prunes(spark, small_dir):
    table = models.layout_flights(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "flights.parquet"))
    assert table.count() == raw.count()
    plan = table.filter((F.col("year") == 2025) & (F.col("month") == 3) & (F.col("airline") == "X1"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text and "PushedFilters: [IsNotNull(airline), EqualTo(airline,X1)]" in text


def test_table_row_counts_survive_a_missing_table(spark, small_dir):
    out = {r.table_name: r.rows for r in models.table_row_counts(
        spark, small_dir, ("flights", "no_such_table", "carriers")).collect()}
    assert out["no_such_table"] is None and out["flights"] > 0 and out["carriers"] > 0


def test_refresh_models_counts(spark, small_dir):
    out = {r.model: r.rows for r in models.refresh_models(spark, small_dir).collect()}
    assert out["stg_flights"] == out["int_flight_features"] > 0
    assert out["mart_delay_summary"] == models.delay_summary(spark, small_dir).count()


def test_load_history_from_csv_files(spark, scratch):
    # Made-up delivery files: two flight files with different column orders.
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "airlines.csv"), "w") as fh:
        fh.write("IATA_CODE,AIRLINE\nAA,Example Air\n")
    with open(os.path.join(raw, "airports.csv"), "w") as fh:
        fh.write("IATA_CODE,AIRPORT,LATITUDE,LONGITUDE\nORD,Example Field,41.9,-87.9\n")
    names = [n for n, _ in FLIGHT_FIELDS]
    row = {"year": "2025", "month": "2", "day": "3", "airline": "AA", "origin_airport": "ORD",
           "departure_delay": "20", "cancelled": "0", "scheduled_departure": "0710"}
    lines_a = [HEADER, ",".join(row.get(n, "") for n in names)]
    rev = list(reversed(names))
    lines_b = [",".join(n.upper() for n in rev), ",".join({**row, "month": "3"}.get(n, "NA") for n in rev)]
    for fname, lines in (("flights_a.csv", lines_a), ("flights_b.csv", lines_b)):
        with open(os.path.join(raw, fname), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    table = models.load_history(spark, raw, os.path.join(scratch, "tables"), prefix="hist_")
    got = sorted((r.month, r.airline, r.departure_delay, r.is_delayed, r.scheduled_departure) for r in table.collect())
    assert got == [(2, "AA", 20.0, 1, "0710"), (3, "AA", 20.0, 1, "0710")]
    assert spark.table("hist_airlines").count() == 1
    again = models.load_history(spark, raw, os.path.join(scratch, "tables"), prefix="hist_")
    assert again.count() == 2


def test_model_jobs_match_reference_sql(spark, medium_dir):
    from duck import assert_same

    assert_same(models.table_row_counts(spark, medium_dir), models.TABLE_ROW_COUNTS_SQL, medium_dir)
    assert_same(models.publish_summary(spark, medium_dir), models.PUBLISH_SUMMARY_SQL, medium_dir)
    assert_same(models.refresh_models(spark, medium_dir), models.REFRESH_MODELS_SQL, medium_dir)
