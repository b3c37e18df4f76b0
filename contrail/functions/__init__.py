"""Column expressions shared by the operators; all are built-in Spark expressions."""

from contrail.functions.expressions import (
    airline_prefix,
    clean_callsign,
    is_delayed,
    delay_minutes,
    distance_category,
    is_weekend,
    null_if_token,
    round_decimal,
    scheduled_hour,
    strip_unicode_space,
    time_of_day,
)
from contrail.functions.variant import json_leaf, json_kind

__all__ = [
    "airline_prefix",
    "clean_callsign",
    "is_delayed",
    "delay_minutes",
    "distance_category",
    "is_weekend",
    "json_kind",
    "json_leaf",
    "null_if_token",
    "round_decimal",
    "scheduled_hour",
    "strip_unicode_space",
    "time_of_day",
]
