"""Small helpers for accepting either a column name or a Column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(value: Column | str) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value
