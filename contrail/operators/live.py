"""Aircraft-state polls: decoding, filtering and live-traffic reports.

A landed poll is (poll_id, fetched_at, body) where body is the response text
``{"time": ..., "states": [[...17 values...], ...]}``. Bodies are parsed once
into a VARIANT; each state vector is exploded into a row and its 17 positions
are typed with a JSON-kind check, so a value of the wrong type becomes NULL
instead of being coerced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import airline_prefix, clean_callsign, strip_unicode_space
from contrail.functions.variant import is_object, json_kind, json_leaf
from contrail.operators.carry import latest_before
from contrail.schemas import LIVE_FLIGHT_COLUMNS, STATE_VECTOR_FIELDS
from contrail.sources.landed import read_state_snapshots
from contrail.sources.tables import distinct_by_key, maybe_broadcast

# The continental United States box: (min latitude, max latitude,
# min longitude, max longitude), edges included.
CONTINENTAL_BOX = (24.396308, 49.384358, -125.0, -66.93457)

# Only states reported by aircraft of this registration country are kept.
DOMESTIC_COUNTRY = "United States"

# Default retention of the live table, in hours.
RETENTION_HOURS = 24


def _states(v: F.Column) -> F.Column:
    return F.try_variant_get(v, "$.states", "array<variant>")


def state_rows(polls: DataFrame) -> DataFrame:
    """Typed state vectors with their position ``pos`` in the poll, copies kept.

    Landed copies of a poll are identical, so (poll_id, pos) identifies a
    vector; callers de-duplicate on it after filtering, which shuffles compact
    typed rows instead of whole response bodies.
    """
    vectors = read_state_snapshots(polls).withColumnRenamed("state", "vec")
    typed = [
        json_leaf("vec", f"$[{i}]", spark_type).alias(name)
        for i, (name, spark_type) in enumerate(STATE_VECTOR_FIELDS)
    ]
    size = F.size(F.try_variant_get(F.col("vec"), "$", "array<variant>"))
    n_elements = F.when(json_kind("vec").startswith("ARRAY"), size).cast("int")
    return vectors.select("poll_id", "fetched_at", "pos", *typed, n_elements.alias("n_elements"))


def decode_state_vectors(polls: DataFrame) -> DataFrame:
    """One typed row per state vector of every distinct poll, before filtering.

    A body that is not a JSON object, or whose ``states`` is missing, null or
    empty, gives no rows. Positions after 16 are ignored; ``n_elements`` is
    the vector's length.
    """
    return state_rows(polls).dropDuplicates(["poll_id", "pos"]).drop("pos")


def state_poll_rejects(polls: DataFrame) -> DataFrame:
    """Distinct polls whose body yields no state vectors, with the reason.

    'not_json' when the body is not a JSON object; 'no_states' when ``states``
    is missing, null or not an array; 'empty_states' for an empty array.
    """
    parsed = polls.select("poll_id", "fetched_at", F.try_parse_json("body").alias("v"))
    states_kind = json_kind("v", "$.states")
    n = F.size(_states(F.col("v")))
    reason = (
        F.when(~is_object("v"), F.lit("not_json"))
        .when(states_kind.isNull() | ~states_kind.startswith("ARRAY"), F.lit("no_states"))
        .when(n == 0, F.lit("empty_states"))
    )
    rejected = parsed.select("poll_id", "fetched_at", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return distinct_by_key(rejected, "poll_id")


def within_bounding_box(df: DataFrame,
                        box: tuple[float, float, float, float] | None = CONTINENTAL_BOX) -> DataFrame:
    """States whose position lies inside ``box`` (edges inside, NULL dropped).

    ``box`` is (min latitude, max latitude, min longitude, max longitude);
    None turns the check off.
    """
    if box is None:
        return df
    lat_min, lat_max, lon_min, lon_max = box
    return df.filter(F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max))


def airborne_domestic(decoded: DataFrame, country: str = DOMESTIC_COUNTRY) -> DataFrame:
    """Airborne states of aircraft registered in ``country`` that send a callsign.

    ``on_ground`` must be false (NULL is dropped); the callsign must have
    non-white-space content.
    """
    return decoded.filter(
        (F.col("on_ground") == F.lit(False))
        & (F.col("origin_country") == F.lit(country))
        & F.col("callsign").isNotNull()
        & (strip_unicode_space("callsign") != F.lit(""))
    )


def stamp_live_flights(kept: DataFrame, *more: str) -> DataFrame:
    """The 12 live-flight columns: cleaned callsign, its prefix, position and
    motion, and the poll's UTC ``fetched_at``; then ``more`` if given."""
    callsign = clean_callsign("callsign")
    return kept.select(
        "icao24",
        callsign.alias("callsign"),
        airline_prefix(callsign).alias("airline_icao"),
        "longitude", "latitude", "baro_altitude", "geo_altitude", "velocity",
        "true_track", "vertical_rate", "on_ground", "fetched_at", *more,
    )


def kept_states(polls: DataFrame,
                box: tuple[float, float, float, float] | None = CONTINENTAL_BOX) -> DataFrame:
    """Typed states (with poll_id and pos) that pass the live-flight filters."""
    return within_bounding_box(airborne_domestic(state_rows(polls)), box)


def live_flights(polls: DataFrame,
                 box: tuple[float, float, float, float] | None = CONTINENTAL_BOX) -> DataFrame:
    """Landed polls to clean airborne domestic flights; one row per kept state.

    Repeated polls are removed after filtering, on (poll_id, position).
    """
    kept = kept_states(polls, box).dropDuplicates(["poll_id", "pos"])
    return stamp_live_flights(kept).select(*LIVE_FLIGHT_COLUMNS)


def retention_cutoff(as_of: dt.datetime, hours: int = RETENTION_HOURS) -> dt.datetime:
    """The oldest ``fetched_at`` that is still retained as of ``as_of``."""
    return as_of - dt.timedelta(hours=hours)


def retain_recent(live: DataFrame, as_of: dt.datetime, hours: int = RETENTION_HOURS) -> DataFrame:
    """Live rows with ``fetched_at`` at or after ``as_of`` minus ``hours``.

    A row exactly at the cutoff stays; rows after ``as_of`` stay too.
    """
    return live.filter(F.col("fetched_at") >= F.lit(retention_cutoff(as_of, hours)))


def recent_live_flights(live: DataFrame, as_of: dt.datetime, hours: int = RETENTION_HOURS) -> DataFrame:
    """The live flights retained as of ``as_of`` (see ``retain_recent``)."""
    return retain_recent(live, as_of, hours)


def retention_report(runs: DataFrame, hours: int = RETENTION_HOURS) -> DataFrame:
    """How each run changes a live table that keeps ``hours`` of flights.

    ``runs`` (poll_id, fetched_at, rows_appended) follow each other by time and
    poll_id. A run that appends rows removes those older than ``hours`` at its
    time; one that appends none removes none. Returns the runs with
    rows_removed and rows_stored. Each day is added up with the days whose rows
    may still be stored, so no task gets all runs.
    """
    day = F.to_date("fetched_at")
    near = runs.withColumn("day", F.explode(F.sequence(day, F.date_add(day, -(-hours // 24)))))
    so_far = Window.partitionBy("day").orderBy("fetched_at", "poll_id").rowsBetween(Window.unboundedPreceding, 0)
    expired = Window.partitionBy("day").orderBy(F.unix_micros("fetched_at")).rangeBetween(
        Window.unboundedPreceding, -hours * 3_600_000_000 - 1)
    rows = F.col("rows_appended")
    left = F.sum(rows).over(so_far) - F.coalesce(F.sum(rows).over(expired), F.lit(0))
    stored = near.withColumn("left", F.when(rows > 0, left)).where(F.col("day") == day).drop("day").checkpoint()
    before = F.coalesce("before", F.lit(0))
    after = F.coalesce("left", before)
    return latest_before(stored, [], ["fetched_at", "poll_id"], "left", "before").select(
        "poll_id", "fetched_at", "rows_appended", (before + rows - after).alias("rows_removed"), after.alias("rows_stored"))


def preview_live_flights(live: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` live rows in a total reading order, for a person to read."""
    return (
        live.orderBy(
            F.col("fetched_at").asc_nulls_first(), F.col("icao24").asc_nulls_first(),
            F.col("callsign").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
            F.col("longitude").asc_nulls_first(), F.col("velocity").asc_nulls_first(),
        )
        .limit(n)
        .select("callsign", "airline_icao", "latitude", "longitude", "velocity")
    )


def aircraft_activity(live: DataFrame) -> DataFrame:
    """Per aircraft: first and last sighting, polls seen in and callsigns used."""
    return live.groupBy("icao24").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetched_at").alias("polls"),
        F.max(F.struct("fetched_at", "callsign")).getField("callsign").alias("last_callsign"),
        F.count_distinct("callsign").alias("callsigns"),
    )


def latest_positions(live: DataFrame) -> DataFrame:
    """The most recent airborne position per aircraft.

    A ``max`` over a struct ordered (fetched_at, callsign, latitude,
    longitude) picks the row, so ties resolve deterministically and the
    aggregate combines on the map side.
    """
    latest = F.max(F.struct(
        "fetched_at", "callsign", "latitude", "longitude",
        "airline_icao", "baro_altitude", "velocity", "true_track",
    )).alias("p")
    return live.groupBy("icao24").agg(latest).select(
        "icao24", "p.callsign", "p.airline_icao", "p.latitude", "p.longitude",
        "p.baro_altitude", "p.velocity", "p.true_track", "p.fetched_at",
    )


def hourly_airborne_counts(live: DataFrame) -> DataFrame:
    """Distinct aircraft and observations per (UTC hour, airline prefix)."""
    return (
        live.groupBy(F.date_trunc("hour", "fetched_at").alias("hour_start"), "airline_icao")
        .agg(
            F.count_distinct("icao24").alias("aircraft"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def live_flight_gaps(live: DataFrame, min_gap_minutes: float = 60) -> DataFrame:
    """Times of more than ``min_gap_minutes`` between consecutive sightings of an aircraft.

    Sightings are the distinct fetch times at which an aircraft was airborne.
    """
    sightings = live.filter(F.col("icao24").isNotNull()).select("icao24", F.col("fetched_at").alias("last_seen")).distinct()
    after = F.lead("last_seen").over(Window.partitionBy("icao24").orderBy("last_seen"))
    minutes = (F.unix_micros("seen_again") - F.unix_micros("last_seen")) / 60e6
    return sightings.withColumn("seen_again", after).withColumn("gap_minutes", minutes).filter(
        F.col("gap_minutes") > min_gap_minutes)


def approx_distinct_aircraft(live: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and an approximate distinct-aircraft count per UTC day.

    Uses mergeable HyperLogLog sketches: with ``lg_config_k`` 14 the relative
    standard error is about 0.8 %, and small days stay in the sketch's exact
    list mode.
    """
    return (
        live.groupBy(F.to_date("fetched_at").alias("obs_date"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.hll_sketch_estimate(F.hll_sketch_agg("icao24", lg_config_k)).alias("aircraft_estimate"),
        )
    )


def live_airline_activity(live: DataFrame, carriers: DataFrame) -> DataFrame:
    """Activity per callsign prefix, named where the prefix is a carrier's ICAO code."""
    names = (
        carriers.filter(F.col("airline_name").isNotNull() & F.col("icao_code").isNotNull())
        .groupBy(F.col("icao_code").alias("airline_icao"))
        .agg(F.min("airline_name").alias("airline_name"))
    )
    activity = live.groupBy("airline_icao").agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count(F.lit(1)).alias("observations"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return activity.join(maybe_broadcast(names), "airline_icao", "left").select(
        "airline_icao", "airline_name", "aircraft", "observations", "first_seen", "last_seen"
    )


# Reference SQL (DuckDB, over a view named ``state_polls``) used by the tests.

# Python's str.strip() white space, as an RE2 character class.
_SQL_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _sql_leaf(i: int, kind: str) -> str:
    path = f"'$[{i}]'"
    if kind == "string":
        return f"CASE WHEN json_type(e, {path}) = 'VARCHAR' THEN json_extract_string(e, {path}) END"
    if kind == "boolean":
        return f"CASE WHEN json_type(e, {path}) = 'BOOLEAN' THEN CAST(json_extract(e, {path}) AS BOOLEAN) END"
    return (f"CASE WHEN json_type(e, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(e, {path}) AS DOUBLE) END")


LIVE_FLIGHTS_SQL = f"""
WITH p AS (
    SELECT poll_id, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at, ANY_VALUE(body) AS body
    FROM state_polls GROUP BY poll_id
),
j AS (
    SELECT poll_id, fetched_at, body FROM p
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.states') = 'ARRAY'
),
v AS (SELECT fetched_at, unnest(json_extract(body, '$.states[*]')) AS e FROM j),
t AS (
    SELECT fetched_at,
           {_sql_leaf(0, "string")} AS icao24,
           {_sql_leaf(1, "string")} AS raw_callsign,
           {_sql_leaf(2, "string")} AS origin_country,
           {_sql_leaf(5, "double")} AS longitude,
           {_sql_leaf(6, "double")} AS latitude,
           {_sql_leaf(7, "double")} AS baro_altitude,
           {_sql_leaf(8, "boolean")} AS on_ground,
           {_sql_leaf(9, "double")} AS velocity,
           {_sql_leaf(10, "double")} AS true_track,
           {_sql_leaf(11, "double")} AS vertical_rate,
           {_sql_leaf(13, "double")} AS geo_altitude
    FROM v
),
s AS (SELECT *, regexp_replace(raw_callsign, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS stripped FROM t)
SELECT icao24, upper(stripped) AS callsign, substr(upper(stripped), 1, 3) AS airline_icao,
       longitude, latitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate,
       on_ground, fetched_at
FROM s
WHERE on_ground = false AND origin_country = 'United States'
  AND raw_callsign IS NOT NULL AND stripped <> ''
  AND latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -125.0 AND -66.93457
"""


def _over_live(select: str) -> str:
    return f"WITH live_flights AS ({LIVE_FLIGHTS_SQL})\n{select}"


RECENT_LIVE_FLIGHTS_SQL = _over_live(
    "SELECT * FROM live_flights WHERE fetched_at >= TIMESTAMP '2026-03-07 00:00:00'"
)

PREVIEW_LIVE_FLIGHTS_SQL = _over_live("""
SELECT callsign, airline_icao, latitude, longitude, velocity FROM live_flights
ORDER BY fetched_at NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST,
         latitude NULLS FIRST, longitude NULLS FIRST, velocity NULLS FIRST
LIMIT 10
""")

AIRCRAFT_ACTIVITY_SQL = _over_live("""
SELECT icao24, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen,
       CAST(COUNT(DISTINCT fetched_at) AS BIGINT) AS polls,
       arg_max(callsign, (fetched_at, callsign)) AS last_callsign,
       CAST(COUNT(DISTINCT callsign) AS BIGINT) AS callsigns
FROM live_flights GROUP BY icao24
""")

LATEST_POSITIONS_SQL = _over_live("""
SELECT icao24, callsign, airline_icao, latitude, longitude, baro_altitude, velocity, true_track, fetched_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY icao24 ORDER BY fetched_at DESC, callsign DESC,
                                 latitude DESC, longitude DESC, airline_icao DESC,
                                 baro_altitude DESC NULLS LAST, velocity DESC NULLS LAST,
                                 true_track DESC NULLS LAST) AS rn
    FROM live_flights
) WHERE rn = 1
""")

HOURLY_AIRBORNE_COUNTS_SQL = _over_live("""
SELECT date_trunc('hour', fetched_at) AS hour_start, airline_icao,
       CAST(COUNT(DISTINCT icao24) AS BIGINT) AS aircraft, CAST(COUNT(*) AS BIGINT) AS observations
FROM live_flights GROUP BY 1, 2
""")

LIVE_AIRLINE_ACTIVITY_SQL = _over_live("""
, names AS (
    SELECT icao_code, MIN(airline_name) AS airline_name FROM carriers
    WHERE airline_name IS NOT NULL AND icao_code IS NOT NULL GROUP BY icao_code
)
SELECT l.airline_icao, n.airline_name, CAST(COUNT(DISTINCT l.icao24) AS BIGINT) AS aircraft,
       CAST(COUNT(*) AS BIGINT) AS observations, MIN(l.fetched_at) AS first_seen, MAX(l.fetched_at) AS last_seen
FROM live_flights l LEFT JOIN names n ON n.icao_code = l.airline_icao
GROUP BY l.airline_icao, n.airline_name
""")

STATE_POLL_REJECTS_SQL = """
WITH p AS (
    SELECT poll_id, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at, ANY_VALUE(body) AS body
    FROM state_polls GROUP BY poll_id
),
r AS (
    SELECT poll_id, fetched_at, CASE
        WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(body, '$.states') IS NULL OR json_type(body, '$.states') <> 'ARRAY' THEN 'no_states'
        WHEN json_array_length(body, '$.states') = 0 THEN 'empty_states'
        END AS reason
    FROM p
)
SELECT poll_id, fetched_at, reason FROM r WHERE reason IS NOT NULL
"""


def _sql_typed(i: int, kind: str) -> str:
    path = f"'$[{i}]'"
    if kind in ("string", "boolean", "double"):
        return _sql_leaf(i, kind)
    if kind == "array<int>":
        return f"CASE WHEN json_type(e, {path}) = 'ARRAY' THEN TRY_CAST(json_extract(e, {path}) AS INTEGER[]) END"
    target = "BIGINT" if kind == "bigint" else "INTEGER"
    return f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, {path}) AS {target}) END"


DECODE_STATE_VECTORS_SQL = f"""
WITH p AS (
    SELECT poll_id, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at, ANY_VALUE(body) AS body
    FROM state_polls GROUP BY poll_id
),
j AS (
    SELECT poll_id, fetched_at, body FROM p
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.states') = 'ARRAY'
),
v AS (SELECT poll_id, fetched_at, unnest(json_extract(body, '$.states[*]')) AS e FROM j)
SELECT poll_id, fetched_at,
       {", ".join(f"{_sql_typed(i, kind)} AS {name}" for i, (name, kind) in enumerate(STATE_VECTOR_FIELDS))},
       CASE WHEN json_type(e) = 'ARRAY' THEN CAST(json_array_length(e) AS INTEGER) END AS n_elements
FROM v
"""
