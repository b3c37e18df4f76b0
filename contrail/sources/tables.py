"""Scans of the stored tables and small-table helpers.

Tables are Parquet, so every scan gets column pruning and filter pushdown
from Catalyst. Dimension lists are joined by broadcast only after their row
count has been checked; otherwise the planner picks a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count that a helper will broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` for landed data whose repeats are exact copies.

    The de-duplication is a hash aggregate with a map-side partial step, so a
    key repeated many times is reduced before the shuffle.
    """
    return df.dropDuplicates([key])


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when its size is checked to be small."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
