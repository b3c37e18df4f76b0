"""Readers for landed live-feed responses.

An outside collector saves every API response with its fetch time. Aircraft
state polls land as (poll_id, fetched_at, body) and weather calls as
(call_id, airport_code, fetched_at, body), in Parquet or JSON-lines files.
Bodies are parsed into VARIANT values once; typing happens in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_state_snapshots(polls: DataFrame) -> DataFrame:
    """One row per state vector of each poll: (poll_id, fetched_at, pos, state).

    ``state`` is the vector as a VARIANT. A body that is not a JSON object, or
    whose ``states`` is missing, null or empty, gives no rows; copies of a
    poll are kept (callers de-duplicate on (poll_id, pos)).
    """
    v = F.try_parse_json("body")
    states = F.try_variant_get(v, "$.states", "array<variant>")
    return polls.select(
        "poll_id", "fetched_at",
        F.posexplode(states).alias("pos", "state"),
    )


def read_weather_payloads(calls: DataFrame) -> DataFrame:
    """Weather calls with the body parsed: (call_id, airport_code, fetched_at, v).

    ``v`` is NULL when the body is not JSON.
    """
    return calls.select("call_id", "airport_code", "fetched_at", F.try_parse_json("body").alias("v"))
