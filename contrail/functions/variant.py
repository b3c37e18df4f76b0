"""Typed access to parsed JSON (Spark VARIANT) that tells absent from null.

``try_variant_get`` alone casts text to numbers ("12" becomes 12.0) and
numbers to text. The feeds want a value of the wrong JSON type to be NULL, so
each leaf is checked with ``schema_of_variant`` before it is cast. An object
with a repeated key does not parse: JSON leaves open which value would count,
so such a response is treated as text that is not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.text import col_of

_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# JSON kinds accepted for each Spark target type.
_KIND_RULES = {
    "string": r"^STRING$",
    "boolean": r"^BOOLEAN$",
    "double": _NUMBER,
    "bigint": _NUMBER,
    "int": _NUMBER,
}


def json_kind(v: Column | str, path: str = "$") -> Column:
    """The JSON kind at ``path``: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT',
    'VOID' for an explicit null, or NULL when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(col_of(v), path, "variant"))


def is_object(v: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (false when absent)."""
    return F.coalesce(json_kind(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON array (false when absent)."""
    return F.coalesce(json_kind(v, path).startswith("ARRAY"), F.lit(False))


def json_leaf(v: Column | str, path: str, spark_type: str) -> Column:
    """The value at ``path`` as ``spark_type``, or NULL if absent, null or of the
    wrong JSON type. Any JSON number fits a double; text never fits a number.

    JSON does not tell 10 from 10.0 or 1e1, so every number without a fraction
    fits an integer, however it is written; 10.5 does not."""
    kind = json_kind(v, path)
    got = F.try_variant_get(col_of(v), path, spark_type)
    if spark_type.startswith("array"):
        return F.when(kind.startswith("ARRAY"), got)
    rule = _KIND_RULES[spark_type]
    fits = kind.rlike(rule)
    if spark_type in ("int", "bigint"):
        number = F.try_variant_get(col_of(v), path, "double")
        fits = fits & (number == F.floor(number))
    return F.when(fits, got)
