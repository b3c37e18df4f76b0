"""Airport weather calls: validation, flattening and weather reports.

A landed call is (call_id, airport_code, fetched_at, body) with a
current-weather JSON document in imperial units. The body is parsed once into
a VARIANT, which keeps the difference between an absent key (SQL NULL) and an
explicit JSON null; the validity rules and the precipitation defaults depend
on that difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contrail.functions.variant import is_array, is_object, json_kind, json_leaf
from contrail.schemas import WEATHER_COLUMNS
from contrail.sources.landed import read_weather_payloads
from contrail.sources.tables import distinct_by_key, maybe_broadcast

# The checks a call must pass, in the order a rejection reason is reported.
REJECT_REASONS = ["not_json", "main", "wind", "clouds", "weather", "rain", "snow"]


def reject_reason(v: F.Column) -> F.Column:
    """The first failed check of a parsed body, or NULL when the call is valid.

    ``main``, ``wind`` and ``clouds`` must be objects, ``weather`` a non-empty
    array whose first element is an object, and ``rain`` / ``snow`` either
    absent or objects (so ``"rain": null`` fails but ``"main": {}`` passes).
    """
    def absent_or_object(path: str) -> F.Column:
        return json_kind(v, path).isNull() | is_object(v, path)

    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~is_object(v, "$.main"), F.lit("main"))
        .when(~is_object(v, "$.wind"), F.lit("wind"))
        .when(~is_object(v, "$.clouds"), F.lit("clouds"))
        .when(~(is_array(v, "$.weather") & is_object(v, "$.weather[0]")), F.lit("weather"))
        .when(~absent_or_object("$.rain"), F.lit("rain"))
        .when(~absent_or_object("$.snow"), F.lit("snow"))
    )


def precipitation_defaults(v: F.Column, part: str) -> F.Column:
    """One-hour rain or snow in mm: 0.0 when the object or key is absent,
    NULL when the key holds null or a non-number."""
    path = f"$.{part}['1h']"
    return F.when(json_kind(v, path).isNull(), F.lit(0.0)).otherwise(json_leaf(v, path, "double"))


def flatten_weather(v: F.Column) -> list[F.Column]:
    """The 12 measured columns of an observation, typed; wrong types are NULL."""
    return [
        json_leaf(v, "$.main.temp", "double").alias("temp_f"),
        json_leaf(v, "$.main.humidity", "int").alias("humidity_pct"),
        json_leaf(v, "$.main.pressure", "int").alias("pressure_hpa"),
        json_leaf(v, "$.visibility", "int").alias("visibility_m"),
        json_leaf(v, "$.wind.speed", "double").alias("wind_speed_mph"),
        json_leaf(v, "$.wind.gust", "double").alias("wind_gust_mph"),
        json_leaf(v, "$.wind.deg", "int").alias("wind_deg"),
        json_leaf(v, "$.clouds.all", "int").alias("cloud_pct"),
        json_leaf(v, "$.weather[0].main", "string").alias("weather_main"),
        json_leaf(v, "$.weather[0].description", "string").alias("weather_desc"),
        precipitation_defaults(v, "rain").alias("rain_1h_mm"),
        precipitation_defaults(v, "snow").alias("snow_1h_mm"),
    ]


def validated_calls(calls: DataFrame) -> DataFrame:
    """Calls with the parsed body ``v`` and their ``reason`` (NULL = valid), copies kept."""
    return read_weather_payloads(calls).withColumn("reason", reject_reason(F.col("v")))


def reject_bad_weather(checked: DataFrame) -> DataFrame:
    """Keep the calls whose ``reason`` is NULL; the rest of a sweep survives a bad payload."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def watched_weather(calls: DataFrame, watch: DataFrame) -> DataFrame:
    """Calls for airports on the watch list (semi-join on the checked-small list)."""
    codes = watch.select("airport_code").distinct()
    return calls.join(maybe_broadcast(codes), "airport_code", "left_semi")


def accepted_observations(calls: DataFrame, watch: DataFrame,
                          observation: Observation | None = None) -> DataFrame:
    """Flattened observations of valid watched calls, keeping ``call_id``.

    With ``observation`` set, the numbers of accepted and rejected calls are
    recorded on it when the result is computed.
    """
    checked = validated_calls(watched_weather(calls, watch)).select(
        "airport_code", "fetched_at", "call_id", "reason", *flatten_weather(F.col("v"))
    )
    # Copies of a call are identical: de-duplicate the compact typed rows,
    # not the response bodies.
    checked = distinct_by_key(checked, "call_id")
    if observation is not None:
        checked = checked.observe(
            observation,
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
    return reject_bad_weather(checked)


def weather_observations(calls: DataFrame, watch: DataFrame,
                         observation: Observation | None = None) -> DataFrame:
    """One typed 14-column observation per valid, distinct, watched call."""
    return accepted_observations(calls, watch, observation).select(*WEATHER_COLUMNS)


def weather_rejects(calls: DataFrame) -> DataFrame:
    """Distinct calls (all airports) that fail validation, with the first failed part."""
    rejected = (
        validated_calls(calls)
        .filter(F.col("reason").isNotNull())
        .select("call_id", "airport_code", "fetched_at", "reason")
    )
    return distinct_by_key(rejected, "call_id")


_CURRENT_FIELDS = ["call_id"] + [c for c in WEATHER_COLUMNS if c not in ("airport_code", "fetched_at")]


def latest_observation(observations: DataFrame) -> DataFrame:
    """Per airport, the observation with the greatest fetched_at, then call_id.

    ``observations`` carries ``call_id``. The struct ``max`` is a mergeable
    aggregate, so merging a stored table with new calls gives the same answer
    as recomputing from all calls, and late calls never replace newer ones.
    """
    latest = F.max(F.struct("fetched_at", *_CURRENT_FIELDS)).alias("o")
    return observations.groupBy("airport_code").agg(latest).select(
        "airport_code", "o.call_id", "o.fetched_at",
        *[f"o.{c}" for c in _CURRENT_FIELDS if c != "call_id"],
    )


def merge_current_weather(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (observations with call_id) into the current table by airport."""
    cols = ["airport_code", "call_id", "fetched_at"] + [c for c in _CURRENT_FIELDS if c != "call_id"]
    return latest_observation(current.select(*cols).unionByName(updates.select(*cols)))


def preview_weather(observations: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` observations by airport and time, for a person to read."""
    return (
        observations.orderBy("airport_code", "fetched_at")
        .limit(n)
        .select("airport_code", "temp_f", "weather_main", "wind_speed_mph")
    )


def weather_lookup(observations: DataFrame, airport_code: str,
                   start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Observations of one airport with start <= fetched_at <= end."""
    return observations.filter(
        (F.col("airport_code") == F.lit(airport_code))
        & F.col("fetched_at").between(F.lit(start), F.lit(end))
    )


def weather_daily_conditions(observations: DataFrame) -> DataFrame:
    """Daily temperature extremes, mean wind and precipitation per airport."""
    return observations.groupBy("airport_code", F.to_date("fetched_at").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temp_f").alias("min_temp_f"),
        F.max("temp_f").alias("max_temp_f"),
        F.avg("wind_speed_mph").alias("avg_wind_mph"),
        F.sum("rain_1h_mm").alias("rain_mm"),
        F.sum("snow_1h_mm").alias("snow_mm"),
    )


def weather_coverage(calls: DataFrame, observations: DataFrame, watch: DataFrame) -> DataFrame:
    """Per hourly sweep, watched airports fetched of all watched.

    A sweep is an hour with a call for a watched airport, accepted or not.
    """
    sweeps = (
        calls.join(watch.select("airport_code").distinct(), "airport_code", "left_semi")
        .select(F.date_trunc("hour", "fetched_at").alias("sweep_hour"))
        .distinct()
    )
    fetched = observations.groupBy(F.date_trunc("hour", "fetched_at").alias("sweep_hour")).agg(
        F.count_distinct("airport_code").alias("fetched")
    )
    total = watch.count()
    return sweeps.join(fetched, "sweep_hour", "left").select(
        "sweep_hour",
        F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
        F.lit(total).cast("bigint").alias("total"),
    )


# Reference SQL (DuckDB, over views ``weather_polls`` and ``watch_airports``)
# used by the tests.

def _sql_num(path: str, target: str, kinds: str = "'DOUBLE', 'BIGINT', 'UBIGINT'") -> str:
    return f"CASE WHEN json_type(body, '{path}') IN ({kinds}) THEN TRY_CAST(json_extract(body, '{path}') AS {target}) END"


def _sql_int(path: str) -> str:
    return _sql_num(path, "INTEGER", "'BIGINT', 'UBIGINT'")


def _sql_text(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN json_extract_string(body, '{path}') END"


def _sql_precipitation(part: str) -> str:
    path = f'$.{part}."1h"'
    return f"CASE WHEN json_type(body, '{path}') IS NULL THEN 0.0 ELSE {_sql_num(path, 'DOUBLE')} END"


_CHECKED_CALLS_SQL = """
calls AS (
    SELECT call_id, ANY_VALUE(airport_code) AS airport_code, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at,
           ANY_VALUE(body) AS body
    FROM weather_polls GROUP BY call_id
),
checked AS (
    SELECT *, CASE
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body, '$.main') IS DISTINCT FROM 'OBJECT' THEN 'main'
        WHEN json_type(body, '$.wind') IS DISTINCT FROM 'OBJECT' THEN 'wind'
        WHEN json_type(body, '$.clouds') IS DISTINCT FROM 'OBJECT' THEN 'clouds'
        WHEN json_type(body, '$.weather') IS DISTINCT FROM 'ARRAY'
          OR json_type(body, '$.weather[0]') IS DISTINCT FROM 'OBJECT' THEN 'weather'
        WHEN json_type(body, '$.rain') IS NOT NULL AND json_type(body, '$.rain') <> 'OBJECT' THEN 'rain'
        WHEN json_type(body, '$.snow') IS NOT NULL AND json_type(body, '$.snow') <> 'OBJECT' THEN 'snow'
        END AS reason
    FROM calls
)"""

ACCEPTED_OBSERVATIONS_SQL = f"""
WITH {_CHECKED_CALLS_SQL}
SELECT airport_code, fetched_at,
       {_sql_num('$.main.temp', 'DOUBLE')} AS temp_f,
       {_sql_int('$.main.humidity')} AS humidity_pct,
       {_sql_int('$.main.pressure')} AS pressure_hpa,
       {_sql_int('$.visibility')} AS visibility_m,
       {_sql_num('$.wind.speed', 'DOUBLE')} AS wind_speed_mph,
       {_sql_num('$.wind.gust', 'DOUBLE')} AS wind_gust_mph,
       {_sql_int('$.wind.deg')} AS wind_deg,
       {_sql_int('$.clouds.all')} AS cloud_pct,
       {_sql_text('$.weather[0].main')} AS weather_main,
       {_sql_text('$.weather[0].description')} AS weather_desc,
       {_sql_precipitation('rain')} AS rain_1h_mm,
       {_sql_precipitation('snow')} AS snow_1h_mm,
       call_id
FROM checked
WHERE reason IS NULL AND airport_code IN (SELECT airport_code FROM watch_airports)
"""

WEATHER_OBSERVATIONS_SQL = f"""
SELECT {', '.join(WEATHER_COLUMNS)} FROM ({ACCEPTED_OBSERVATIONS_SQL})
"""

WEATHER_REJECTS_SQL = f"""
WITH {_CHECKED_CALLS_SQL}
SELECT call_id, airport_code, fetched_at, reason FROM checked WHERE reason IS NOT NULL
"""


def _over_observations(select: str) -> str:
    return f"WITH observations AS ({ACCEPTED_OBSERVATIONS_SQL})\n{select}"


CURRENT_WEATHER_SQL = _over_observations(f"""
SELECT airport_code, call_id, fetched_at, {', '.join(c for c in WEATHER_COLUMNS[2:])}
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY airport_code ORDER BY fetched_at DESC, call_id DESC) AS rn
    FROM observations
) WHERE rn = 1
""")

PREVIEW_WEATHER_SQL = _over_observations("""
SELECT airport_code, temp_f, weather_main, wind_speed_mph FROM observations
ORDER BY airport_code, fetched_at LIMIT 10
""")

WEATHER_DAILY_CONDITIONS_SQL = _over_observations("""
SELECT airport_code, CAST(fetched_at AS DATE) AS obs_date,
       CAST(COUNT(*) AS BIGINT) AS observations, MIN(temp_f) AS min_temp_f, MAX(temp_f) AS max_temp_f,
       AVG(wind_speed_mph) AS avg_wind_mph, SUM(rain_1h_mm) AS rain_mm, SUM(snow_1h_mm) AS snow_mm
FROM observations GROUP BY 1, 2
""")

WEATHER_COVERAGE_SQL = _over_observations("""
, sweeps AS (SELECT DISTINCT date_trunc('hour', timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS sweep_hour FROM weather_polls
            WHERE airport_code IN (SELECT airport_code FROM watch_airports)),
fetched AS (
    SELECT date_trunc('hour', fetched_at) AS sweep_hour, COUNT(DISTINCT airport_code) AS fetched
    FROM observations GROUP BY 1
)
SELECT s.sweep_hour, CAST(COALESCE(f.fetched, 0) AS BIGINT) AS fetched,
       CAST((SELECT COUNT(*) FROM watch_airports) AS BIGINT) AS total
FROM sweeps s LEFT JOIN fetched f ON f.sweep_hour = s.sweep_hour
""")

WEATHER_LOOKUP_SQL = _over_observations(f"""
, pick AS (
    SELECT airport_code, MIN(fetched_at) AS first FROM observations
    GROUP BY airport_code ORDER BY airport_code LIMIT 1
)
SELECT {', '.join('o.' + c for c in WEATHER_COLUMNS)}
FROM observations o JOIN pick p ON o.airport_code = p.airport_code
WHERE o.fetched_at BETWEEN p.first AND p.first + INTERVAL 2 DAY
""")
