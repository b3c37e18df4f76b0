"""The latest value known before a row, in tables too long to be sorted as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """``rows`` with a column ``out``: the last non-null ``value`` of an earlier row with the same ``keys``.

    Rows are ordered by ``order``, whose first column is a timestamp. Every hour
    is sorted by itself and hands its last value on to the hours after it, so a
    key with a long history is spread over many tasks. ``rows`` is read twice.
    """
    hourly = rows.withColumn("_hour", F.date_trunc("hour", order[0]))
    earlier = (Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy(*keys, "_hour").orderBy(*order).rowsBetween(*earlier)
    by_hour = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(*earlier)
    at = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = hourly.groupBy(*keys, "_hour").agg(F.max_by(value, at).alias("_end"))
    carried = ends.select(*keys, "_hour", F.last("_end", ignorenulls=True).over(by_hour).alias("_carried"))
    found = hourly.withColumn(out, F.last(value, ignorenulls=True).over(in_hour))
    return found.join(carried, [*keys, "_hour"], "left").withColumn(
        out, F.coalesce(out, "_carried")).drop("_hour", "_carried")
