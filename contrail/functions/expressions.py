"""Scalar column expressions for labels, buckets, rounding and text cleanup.

Each function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.text import col_of

# A departure this many minutes late or more counts as delayed.
DELAY_THRESHOLD_MIN = 15

# Text that the flight CSV deliveries use for a missing value, besides the
# empty field: the default NA tokens of the pandas CSV reader.
CSV_NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Python's str.strip() removes Unicode white space plus the four
# information separators U+001C..U+001F; this pattern removes the same set.
_STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def round_decimal(value: Column | str, scale: int = 1) -> Column:
    """Round a double the way a database does after a NUMERIC conversion.

    The double is first reduced to 15 significant digits, then rounded to
    ``scale`` decimals with ties away from zero, so 23/80*100
    (28.749999999999996) gives 28.8 and -0.25 gives -0.3. The result is a
    double; NULL stays NULL.
    """
    c = col_of(value)
    fifteen = F.format_string("%.15g", c).cast("decimal(38,18)")
    return F.when(c.isNotNull(), F.round(fifteen, scale).cast("double"))


def scheduled_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM clock string: floor(value / 100); NULL gives 0.

    '2400' gives 24 and '905' gives 9. Non-numeric text raises an error under
    ANSI mode rather than silently becoming a number.
    """
    numeric = F.coalesce(col_of(hhmm).cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    return F.floor(numeric / F.lit(100)).cast("int")


def is_delayed(delay: Column | str, threshold: float = DELAY_THRESHOLD_MIN) -> Column:
    """1 when the delay is at least ``threshold`` minutes, otherwise 0 (also for NULL)."""
    return F.when(col_of(delay) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def delay_minutes(delay: Column | str) -> Column:
    """Regression target: the delay widened to double and floored at 0; NULL gives 0."""
    return F.greatest(F.coalesce(col_of(delay).cast("double"), F.lit(0.0)), F.lit(0.0))


def time_of_day(hour: Column | str) -> Column:
    """6-9 morning, 10-14 midday, 15-19 afternoon, anything else evening."""
    h = col_of(hour)
    return (
        F.when(h.between(6, 9), F.lit("morning"))
        .when(h.between(10, 14), F.lit("midday"))
        .when(h.between(15, 19), F.lit("afternoon"))
        .otherwise(F.lit("evening"))
    )


def is_weekend(day_of_week: Column | str) -> Column:
    """1 for day 6 or 7 (Monday = 1), otherwise 0, also for NULL."""
    return F.when(col_of(day_of_week).isin(6, 7), F.lit(1)).otherwise(F.lit(0))


def distance_category(miles: Column | str) -> Column:
    """Under 500 short, under 1500 medium, everything else (NULL too) long."""
    m = col_of(miles)
    return (
        F.when(m < 500, F.lit("short"))
        .when(m < 1500, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def strip_unicode_space(text: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip`` does."""
    return F.regexp_replace(col_of(text), _STRIP_PATTERN, "")


def clean_callsign(callsign: Column | str) -> Column:
    """Callsign with surrounding white space removed, upper-cased."""
    return F.upper(strip_unicode_space(callsign))


def airline_prefix(clean: Column | str, width: int = 3) -> Column:
    """First ``width`` characters of a cleaned callsign (not validated)."""
    return F.substring(col_of(clean), 1, width)


def null_if_token(field: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when a CSV field is empty or one of the missing-value tokens."""
    c = col_of(field)
    toks = CSV_NULL_TOKENS if tokens is None else tokens
    return F.when((c == F.lit("")) | c.isin(toks), F.lit(None).cast("string")).otherwise(c)
