"""Reports over raw and staged flights: trends, causes, cancellations, quality.

All are aggregates with a map-side partial step; joins against the dimension
lists happen after aggregation, on a few rows per code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD_MIN
from contrail.operators.features import add_buckets
from contrail.operators.staging import clean_flight_columns, label_raw_flights, over_staged_sql, valid_flights
from contrail.operators.stats import route_stats
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import maybe_broadcast


def _rate_columns() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("flights"),
        F.sum("is_delayed").cast("bigint").alias("delayed_flights"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))


def daily_delay_trend(staged: DataFrame) -> DataFrame:
    """Per (year, month, day) present: flights, delayed, rate and mean delay."""
    out = staged.groupBy("year", "month", "day").agg(
        *_rate_columns(), F.avg("departure_delay_min").alias("avg_delay_min")
    )
    return _with_rate(out).select(
        "year", "month", "day", "flights", "delayed_flights", "delay_rate", "avg_delay_min"
    )


def airline_month_delay(staged: DataFrame) -> DataFrame:
    """Delay rate per airline per calendar month, years kept apart."""
    out = (
        staged.filter(F.col("airline_iata").isNotNull())
        .groupBy("airline_iata", "year", "month")
        .agg(*_rate_columns())
    )
    return _with_rate(out)


def bucket_delay_rates(staged: DataFrame) -> DataFrame:
    """Delay rate by (time of day, weekend flag, distance category)."""
    keyed = staged.select("scheduled_hour", "day_of_week", "distance_miles", "is_delayed")
    out = (
        add_buckets(keyed)
        .groupBy("time_of_day", "is_weekend", "distance_category")
        .agg(*_rate_columns())
    )
    return _with_rate(out)


def monthly_airline_ranking(staged: DataFrame) -> DataFrame:
    """Carriers ranked by delay rate within each (year, month), best first.

    Ties in rate share a rank (dense ranking) and are listed by code. The
    window runs over the per-month airline aggregates, a few rows per month.
    """
    per_month = (
        staged.filter(F.col("airline_iata").isNotNull())
        .groupBy("year", "month", "airline_iata")
        .agg(*_rate_columns())
    )
    ranked = _with_rate(per_month).withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("year", "month").orderBy(F.col("delay_rate"))),
    )
    return ranked.select(
        "year", "month", "airline_iata", "flights", "delayed_flights", "delay_rate",
        F.col("rank").cast("int"),
    )


def route_delay_trend(staged: DataFrame) -> DataFrame:
    """Monthly delay rate per directional route and its change from the
    route's previous month with flights.

    Flights are aggregated per (route, year, month) first, so the window that
    looks back one month sees at most one row per route and month, however
    busy the route.
    """
    monthly = (
        staged.filter(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport", "year", "month")
        .agg(*_rate_columns())
    )
    monthly = _with_rate(monthly)
    previous = F.lag("delay_rate").over(
        Window.partitionBy("origin_airport", "destination_airport").orderBy("year", "month")
    )
    return monthly.select(
        "origin_airport", "destination_airport", "year", "month", "flights", "delay_rate",
        (F.col("delay_rate") - previous).alias("delay_rate_change"),
    )


def delay_cause_breakdown(staged: DataFrame) -> DataFrame:
    """Minutes of delay per cause and flights with any cause, per airline."""
    causes = ["weather_delay_min", "airline_delay_min", "late_aircraft_delay_min", "air_system_delay_min"]
    any_cause = F.lit(False)
    for c in causes:
        any_cause = any_cause | F.col(c).isNotNull()
    return (
        staged.filter(F.col("airline_iata").isNotNull())
        .groupBy("airline_iata")
        .agg(
            F.sum("weather_delay_min").alias("weather_min"),
            F.sum("airline_delay_min").alias("airline_min"),
            F.sum("late_aircraft_delay_min").alias("late_aircraft_min"),
            F.sum("air_system_delay_min").alias("air_system_min"),
            F.count(F.when(any_cause, 1)).alias("flights_with_cause"),
        )
    )


def followed_flights(raw: DataFrame) -> DataFrame:
    """Staged flights with ``departure_clock``, ``previous`` (clock and arrival delay) and ``knock_on``.

    The previous flights are those at the greatest scheduled clock time below
    the flight's own; copies of a row share it and so never precede each other.
    ``knock_on`` is 1 if the flight left late after a flight that arrived 15 or
    more minutes late. Flights without a tail number or a clock time have no
    previous flight; they stay out of the window, where they would be one group.
    """
    clock = F.col("scheduled_departure").try_cast("int").alias("departure_clock")
    staged = clean_flight_columns(valid_flights(raw), clock)
    known = F.coalesce((F.col("tail_number") != "") & F.col("departure_clock").isNotNull(), F.lit(False))
    earlier = Window.partitionBy("tail_number", "year", "month", "day").orderBy("departure_clock").rangeBetween(
        Window.unboundedPreceding, -1)
    arrival = F.struct("departure_clock", "arrival_delay_min")
    followed = staged.filter(known).withColumn("previous", F.max(arrival).over(earlier))
    rest = staged.filter(~known).withColumn("previous", F.lit(None).cast(followed.schema["previous"].dataType))
    late = (F.col("is_delayed") == 1) & (F.col("previous.arrival_delay_min") >= DELAY_THRESHOLD_MIN)
    return followed.union(rest).withColumn("knock_on", F.when(late, 1).otherwise(0))


def aircraft_rotations(raw: DataFrame) -> DataFrame:
    """Every staged flight with how late the same aircraft's previous flight of the day arrived."""
    return followed_flights(raw).select(
        "tail_number", "year", "month", "day", "departure_clock", "airline_iata", "flight_number", "origin_airport",
        "destination_airport", "departure_delay_min", "is_delayed", F.col("previous.departure_clock").alias("previous_clock"),
        F.col("previous.arrival_delay_min").alias("previous_arrival_delay_min"), "knock_on")


def cancellation_rates(raw: DataFrame) -> DataFrame:
    """Cancelled share of raw flights per space-trimmed airline code, by reason."""
    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    reason = F.col("cancellation_reason")

    def by_reason(code: str) -> F.Column:
        return F.count(F.when(cancelled & (reason == F.lit(code)), 1)).alias(f"reason_{code.lower()}")

    out = (
        raw.select(F.trim(F.col("airline")).alias("airline"), "cancelled", "cancellation_reason")
        .filter(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count(F.when(cancelled, 1)).alias("cancelled"),
            by_reason("A"), by_reason("B"), by_reason("C"), by_reason("D"),
        )
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled"))


def row_digest(rows: DataFrame, columns: list[str]) -> F.Column:
    """SHA-256 of the values of ``columns``: the same for two rows just where grouping by these columns joins them.

    Every value stands behind its length, so that none can run into the next; NULL has none.
    """
    kinds = dict(rows.dtypes)
    values = [(F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c)).cast("string") for c in columns]  # -0.0 is 0.0
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256))


def duplicate_flight_report(raw: DataFrame) -> DataFrame:
    """Total rows, distinct rows over all 31 columns (NULLs equal) and repeats.

    One scan: group by a digest of every column (partial aggregation collapses
    repeats before the shuffle), then a global sum over the groups. Grouping by
    the columns themselves would keep whole rows in memory.
    """
    groups = raw.groupBy(row_digest(raw, FLIGHT_COLUMNS).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def load_profile(raw: DataFrame, threshold: float = DELAY_THRESHOLD_MIN) -> DataFrame:
    """Row count, mean departure delay and delayed count of the raw table."""
    delay = F.col("departure_delay").cast("double")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(delay).alias("avg_departure_delay"),
        F.count(F.when(delay >= F.lit(float(threshold)), 1)).alias("delayed_flights"),
    )


def orphan_codes(staged: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by staged flights that the airline or airport list lacks.

    One grouping-sets aggregate counts flights per airline, origin and
    destination code in a single scan; the anti-join then sees one row per
    (kind, code) against the small, checked list of known codes.
    """
    keys = ["airline_iata", "origin_airport", "destination_airport"]
    kinds = [("airline", "airline_iata"), ("origin", "origin_airport"), ("destination", "destination_airport")]
    counted = staged.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("flights")
    )
    kind, code = None, None
    for i, (name, column) in enumerate(kinds):
        hit = F.col("gid") == F.lit((1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)))
        kind = F.when(hit, F.lit(name)) if kind is None else kind.when(hit, F.lit(name))
        code = F.when(hit, F.col(column)) if code is None else code.when(hit, F.col(column))
    used = counted.select(kind.alias("kind"), code.alias("code"), "flights").filter(F.col("code").isNotNull())
    carrier_codes = carriers.select(F.lit("airline").alias("kind"), F.trim(F.col("iata_code")).alias("code"))
    airport_codes = airports.select(F.trim(F.col("iata_code")).alias("code"))
    known = carrier_codes.unionByName(
        airport_codes.select(F.lit("origin").alias("kind"), "code")
    ).unionByName(
        airport_codes.select(F.lit("destination").alias("kind"), "code")
    ).filter(F.col("code").isNotNull()).distinct()
    return used.join(maybe_broadcast(known), ["kind", "code"], "left_anti").select("kind", "code", "flights")


def busiest_routes(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directional routes with both codes known, ranked 1..k."""
    order = [F.col("route_total_flights").desc(), F.col("origin_airport"), F.col("destination_airport")]
    top = (
        route_stats(staged)
        .filter(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    # The window runs over at most k rows that the limit already gathered.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "origin_airport", "destination_airport",
        "route_total_flights", "route_delay_rate",
    )


def approx_delay_percentiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile departure delay per airline.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    large carrier is summarised on the map side; with ``accuracy`` 10,000 the
    rank error is at most n/10,000.
    """
    delay = F.col("departure_delay_min")
    return (
        staged.filter(F.col("airline_iata").isNotNull() & delay.isNotNull())
        .groupBy("airline_iata")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(delay, 0.5, accuracy).alias("p50_delay_min"),
            F.percentile_approx(delay, 0.9, accuracy).alias("p90_delay_min"),
        )
    )


def flight_lookup(raw: DataFrame, airline: str, origin: str, flight_date: dt.date) -> DataFrame:
    """Raw labelled flights of one airline from one origin on one date.

    The date parts are compared as stored columns, so the predicates reach the
    Parquet scan (and prune year/month partitions of a laid-out table).
    """
    cond = (
        (F.col("year") == F.lit(flight_date.year))
        & (F.col("month") == F.lit(flight_date.month))
        & (F.col("day") == F.lit(flight_date.day))
        & (F.trim(F.col("airline")) == F.lit(airline))
        & (F.trim(F.col("origin_airport")) == F.lit(origin))
    )
    return label_raw_flights(raw.filter(cond)).select(
        "airline", "flight_number", "tail_number", "origin_airport",
        "destination_airport", "scheduled_departure", "departure_delay",
        "cancelled", "is_delayed",
    )


def busiest_lookup_key(raw: DataFrame) -> tuple[str, str, dt.date] | None:
    """A default lookup key: the (airline, origin, real date) with most raw rows.

    Ties go to the smallest airline, origin and date. Returns None for an
    empty table.
    """
    date = F.try_make_timestamp(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    keyed = raw.select(
        F.trim(F.col("airline")).alias("airline"),
        F.trim(F.col("origin_airport")).alias("origin"),
        F.to_date(date).alias("flight_date"),
    ).filter(F.col("airline").isNotNull() & F.col("origin").isNotNull() & F.col("flight_date").isNotNull())
    top = (
        keyed.groupBy("airline", "origin", "flight_date").count()
        .orderBy(F.col("count").desc(), "airline", "origin", "flight_date")
        .limit(1)
        .collect()
    )
    if not top:
        return None
    return top[0]["airline"], top[0]["origin"], top[0]["flight_date"]


# Reference SQL (DuckDB) for the reports, over views named after the tables.

DAILY_DELAY_TREND_SQL = over_staged_sql("""
SELECT year, month, day, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(is_delayed) AS BIGINT) AS delayed_flights,
       SUM(is_delayed) / COUNT(*) AS delay_rate,
       AVG(departure_delay_min) AS avg_delay_min
FROM stage_flights GROUP BY year, month, day
""")

AIRLINE_MONTH_DELAY_SQL = over_staged_sql("""
SELECT airline_iata, year, month, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(is_delayed) AS BIGINT) AS delayed_flights,
       SUM(is_delayed) / COUNT(*) AS delay_rate
FROM stage_flights WHERE airline_iata IS NOT NULL GROUP BY airline_iata, year, month
""")

BUCKET_DELAY_RATES_SQL = over_staged_sql("""
, b AS (
    SELECT is_delayed,
           CASE WHEN scheduled_hour BETWEEN 6 AND 9 THEN 'morning'
                WHEN scheduled_hour BETWEEN 10 AND 14 THEN 'midday'
                WHEN scheduled_hour BETWEEN 15 AND 19 THEN 'afternoon'
                ELSE 'evening' END AS time_of_day,
           CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN distance_miles < 500 THEN 'short'
                WHEN distance_miles < 1500 THEN 'medium'
                ELSE 'long' END AS distance_category
    FROM stage_flights
)
SELECT time_of_day, is_weekend, distance_category, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(is_delayed) AS BIGINT) AS delayed_flights,
       SUM(is_delayed) / COUNT(*) AS delay_rate
FROM b GROUP BY time_of_day, is_weekend, distance_category
""")

MONTHLY_AIRLINE_RANKING_SQL = over_staged_sql("""
, per_month AS (
    SELECT year, month, airline_iata, CAST(COUNT(*) AS BIGINT) AS flights,
           CAST(SUM(is_delayed) AS BIGINT) AS delayed_flights,
           SUM(is_delayed) / COUNT(*) AS delay_rate
    FROM stage_flights WHERE airline_iata IS NOT NULL GROUP BY year, month, airline_iata
)
SELECT year, month, airline_iata, flights, delayed_flights, delay_rate,
       CAST(DENSE_RANK() OVER (PARTITION BY year, month ORDER BY delay_rate) AS INTEGER) AS rank
FROM per_month
""")

ROUTE_DELAY_TREND_SQL = over_staged_sql("""
, monthly AS (
    SELECT origin_airport, destination_airport, year, month, CAST(COUNT(*) AS BIGINT) AS flights,
           SUM(is_delayed) / COUNT(*) AS delay_rate
    FROM stage_flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY origin_airport, destination_airport, year, month
)
SELECT origin_airport, destination_airport, year, month, flights, delay_rate,
       delay_rate - LAG(delay_rate) OVER (PARTITION BY origin_airport, destination_airport
                                          ORDER BY year, month) AS delay_rate_change
FROM monthly
""")

DELAY_CAUSE_BREAKDOWN_SQL = over_staged_sql("""
SELECT airline_iata,
       SUM(weather_delay_min) AS weather_min,
       SUM(airline_delay_min) AS airline_min,
       SUM(late_aircraft_delay_min) AS late_aircraft_min,
       SUM(air_system_delay_min) AS air_system_min,
       CAST(COUNT(*) FILTER (WHERE weather_delay_min IS NOT NULL OR airline_delay_min IS NOT NULL
                              OR late_aircraft_delay_min IS NOT NULL OR air_system_delay_min IS NOT NULL)
            AS BIGINT) AS flights_with_cause
FROM stage_flights WHERE airline_iata IS NOT NULL GROUP BY airline_iata
""")

CANCELLATION_RATES_SQL = """
SELECT TRIM(airline) AS airline,
       CAST(COUNT(*) AS BIGINT) AS scheduled,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'A') AS BIGINT) AS reason_a,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'B') AS BIGINT) AS reason_b,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'C') AS BIGINT) AS reason_c,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'D') AS BIGINT) AS reason_d,
       COUNT(*) FILTER (WHERE cancelled = 1) / COUNT(*) AS cancel_rate
FROM flights WHERE airline IS NOT NULL GROUP BY TRIM(airline)
"""

DUPLICATE_FLIGHT_REPORT_SQL = """
SELECT CAST((SELECT COUNT(*) FROM flights) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM flights)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM flights) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM flights)) AS BIGINT)
           AS duplicate_rows
"""

LOAD_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       AVG(CAST(departure_delay AS DOUBLE)) AS avg_departure_delay,
       CAST(COUNT(*) FILTER (WHERE departure_delay >= 15) AS BIGINT) AS delayed_flights
FROM flights
"""

ORPHAN_CODES_SQL = over_staged_sql("""
, carrier_codes AS (SELECT DISTINCT TRIM(iata_code) AS code FROM carriers),
airport_codes AS (SELECT DISTINCT TRIM(iata_code) AS code FROM airport_list)
SELECT 'airline' AS kind, airline_iata AS code, CAST(COUNT(*) AS BIGINT) AS flights
FROM stage_flights WHERE airline_iata IS NOT NULL
  AND airline_iata NOT IN (SELECT code FROM carrier_codes WHERE code IS NOT NULL)
GROUP BY airline_iata
UNION ALL
SELECT 'origin', origin_airport, CAST(COUNT(*) AS BIGINT)
FROM stage_flights WHERE origin_airport IS NOT NULL
  AND origin_airport NOT IN (SELECT code FROM airport_codes WHERE code IS NOT NULL)
GROUP BY origin_airport
UNION ALL
SELECT 'destination', destination_airport, CAST(COUNT(*) AS BIGINT)
FROM stage_flights WHERE destination_airport IS NOT NULL
  AND destination_airport NOT IN (SELECT code FROM airport_codes WHERE code IS NOT NULL)
GROUP BY destination_airport
""")

BUSIEST_ROUTES_SQL = over_staged_sql("""
, routes AS (
    SELECT origin_airport, destination_airport, CAST(COUNT(*) AS BIGINT) AS route_total_flights,
           AVG(CAST(is_delayed AS DOUBLE)) AS route_delay_rate
    FROM stage_flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY origin_airport, destination_airport
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY route_total_flights DESC, origin_airport, destination_airport) AS INTEGER)
           AS rank,
       origin_airport, destination_airport, route_total_flights, route_delay_rate
FROM routes
ORDER BY rank
LIMIT 20
""")

FLIGHT_LOOKUP_SQL = """
WITH keyed AS (
    SELECT TRIM(airline) AS a, TRIM(origin_airport) AS o,
           TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d
    FROM flights
    WHERE airline IS NOT NULL AND origin_airport IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
pick AS (
    SELECT a, o, d FROM keyed WHERE d IS NOT NULL
    GROUP BY a, o, d ORDER BY COUNT(*) DESC, a, o, d LIMIT 1
)
SELECT f.airline, f.flight_number, f.tail_number, f.origin_airport, f.destination_airport,
       f.scheduled_departure, f.departure_delay, f.cancelled,
       CAST(CASE WHEN f.departure_delay >= 15 THEN 1 ELSE 0 END AS TINYINT) AS is_delayed
FROM flights f, pick p
WHERE TRIM(f.airline) = p.a AND TRIM(f.origin_airport) = p.o
  AND f.year = year(p.d) AND f.month = month(p.d) AND f.day = day(p.d)
"""
