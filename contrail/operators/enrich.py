"""Reports that combine flights with the live feeds.

Weather is attached to flights with an equi-join on (airport, hour): the
observations are first reduced to one row per (airport, UTC hour), so the
join needs no range condition and the reduced side grows with airports x
hours, not with flights. A hub airport's flights are spread by adaptive
skew-join splitting when that side is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.carry import latest_before
from contrail.session import shared_dir
from contrail.sources.tables import distinct_by_key

# Hourly weather tables up to this many rows are broadcast to the flight join.
HOURLY_WEATHER_BROADCAST_MAX_ROWS = 1_000_000

EARTH_RADIUS_MILES = 3958.8


def departure_hour(year: str = "year", month: str = "month", day: str = "day",
                   hour: str = "scheduled_hour") -> F.Column:
    """UTC timestamp of the scheduled departure hour; NULL for an impossible date.

    Hour 24 is 00:00 of the next day.
    """
    midnight = F.try_make_timestamp(
        F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return midnight + F.make_dt_interval(F.lit(0), F.col(hour))


def hourly_weather(observations: DataFrame) -> DataFrame:
    """One observation per (airport, UTC hour): the latest, then greatest call_id."""
    latest = F.max(F.struct(
        "fetched_at", "call_id", "temp_f", "wind_speed_mph", "visibility_m",
        "weather_main", "rain_1h_mm", "snow_1h_mm",
    )).alias("w")
    return (
        observations.groupBy("airport_code", F.date_trunc("hour", "fetched_at").alias("obs_hour"))
        .agg(latest)
    )


def _attach_weather(staged: DataFrame, observations: DataFrame,
                    broadcast_max_rows: int = HOURLY_WEATHER_BROADCAST_MAX_ROWS) -> DataFrame:
    shared_dir(staged.sparkSession)
    hourly = hourly_weather(observations).checkpoint()
    if hourly.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        hourly = F.broadcast(hourly)
    flights = staged.select(
        "airline_iata", "origin_airport", "destination_airport", "year", "month", "day",
        "scheduled_hour", "departure_delay_min", "is_delayed",
        departure_hour().alias("departure_hour"),
    )
    cond = (flights["origin_airport"] == hourly["airport_code"]) & (
        flights["departure_hour"] == hourly["obs_hour"]
    )
    return flights.join(hourly, cond, "left").select(
        flights["*"],
        F.col("w.temp_f"), F.col("w.wind_speed_mph"), F.col("w.visibility_m"),
        F.col("w.weather_main"), F.col("w.rain_1h_mm"), F.col("w.snow_1h_mm"),
        hourly["obs_hour"].isNotNull().alias("_matched"),
    )


def flight_weather_features(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Each staged flight with its origin's observed weather in the departure hour.

    ``observations`` are accepted observations carrying ``call_id``.
    """
    return _attach_weather(staged, observations).drop("_matched")


def delay_by_weather_condition(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Delay rate of flights that found a weather observation, per condition."""
    matched = _attach_weather(staged, observations).filter(F.col("_matched"))
    return (
        matched.groupBy("weather_main")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("is_delayed").cast("bigint").alias("delayed_flights"),
            F.avg("departure_delay_min").alias("avg_delay_min"),
        )
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
        .select("weather_main", "flights", "delayed_flights", "delay_rate", "avg_delay_min")
    )


def precipitation_delay_rates(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Per origin airport with weather, delay rates of departures in wet versus
    dry observed hours.

    A departure hour is wet when its observation reports rain or snow in the
    last hour (more than 0 mm), dry when both are 0; hours whose
    precipitation is unknown (NULL) are left out of both groups.
    """
    matched = _attach_weather(staged, observations).filter(F.col("_matched"))
    rain, snow = F.col("rain_1h_mm"), F.col("snow_1h_mm")
    wet = (rain > 0) | (snow > 0)
    dry = (rain == 0) & (snow == 0)
    delayed = F.col("is_delayed")
    out = matched.groupBy("origin_airport").agg(
        F.count(F.when(wet, 1)).alias("wet_flights"),
        F.sum(F.when(wet, delayed)).cast("bigint").alias("wet_delayed"),
        F.count(F.when(dry, 1)).alias("dry_flights"),
        F.sum(F.when(dry, delayed)).cast("bigint").alias("dry_delayed"),
    )
    return out.select(
        "origin_airport", "wet_flights",
        (F.col("wet_delayed") / F.col("wet_flights")).alias("wet_delay_rate"),
        "dry_flights",
        (F.col("dry_delayed") / F.col("dry_flights")).alias("dry_delay_rate"),
    )


def miles_between(lat: F.Column, lon: F.Column, other_lat: F.Column, other_lon: F.Column) -> F.Column:
    """Great-circle distance of two positions in degrees, on a sphere."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    chord = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def live_flight_weather(live: DataFrame, observations: DataFrame, watch: DataFrame) -> DataFrame:
    """Every live flight with its nearest watched airport and the latest weather seen there by then.

    ``observations`` carry ``call_id``, which decides between two of the same
    time. Of airports equally near the smallest code is taken. The watch list is
    a short list by nature (its airports are polled every hour) and is handed
    to the flights as one value; weather is then looked up by airport and time.
    """
    shared_dir(live.sparkSession)
    airports = watch.agg(F.collect_list(F.struct("airport_code", "lat", "lon"))).scalar()
    nearest = F.array_min(F.transform("airports", lambda a: F.struct(
        miles_between(F.col("latitude"), F.col("longitude"), a["lat"], a["lon"]).alias("distance_miles"), a["airport_code"])))
    weather = ["temp_f", "wind_speed_mph", "visibility_m", "weather_main", "rain_1h_mm", "snow_1h_mm"]
    flight = ["icao24", "callsign", "fetched_at", "latitude", "longitude"]
    seen = observations.select("airport_code", "fetched_at", F.lit(False).alias("is_flight"), "call_id",
                               F.struct(F.col("fetched_at").alias("observed_at"), *weather).alias("weather"))
    flights = live.withColumn("airports", airports).select(*flight, nearest.alias("near"), F.lit(True).alias("is_flight")).select(
        *flight, "is_flight", F.col("near.airport_code").alias("airport_code"), "near.distance_miles")
    rows = flights.unionByName(seen, allowMissingColumns=True).checkpoint()
    found = latest_before(rows, ["airport_code"], ["fetched_at", "is_flight", "call_id"], "weather", "latest")
    return found.where("is_flight").select(*flight, "airport_code", "distance_miles", "latest.*")


def ingest_run_summary(polls: DataFrame, calls: DataFrame,
                       live: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per hourly ingestion run (an hour with any poll or call).

    Counts are of the rows that run's batches produced. A failed fetch yields
    no rows, so every run reports 'success', also with zero counts.
    """
    def hour(df: DataFrame) -> F.Column:
        return F.date_trunc("hour", df["fetched_at"]).alias("run_hour")

    poll_times = distinct_by_key(polls.select("poll_id", "fetched_at"), "poll_id")
    call_times = distinct_by_key(calls.select("call_id", "fetched_at"), "call_id")
    starts = (
        poll_times.select(hour(poll_times), "fetched_at")
        .unionByName(call_times.select(hour(call_times), "fetched_at"))
        .groupBy("run_hour")
        .agg(F.min("fetched_at").alias("started_at"))
    )
    weather_n = observations.groupBy(hour(observations)).agg(F.count(F.lit(1)).alias("weather_airports"))
    live_n = live.groupBy(hour(live)).agg(F.count(F.lit(1)).alias("flights_tracked"))
    return (
        starts.join(weather_n, "run_hour", "left")
        .join(live_n, "run_hour", "left")
        .select(
            "run_hour",
            F.lit("success").alias("status"),
            "started_at",
            F.coalesce("weather_airports", F.lit(0)).cast("bigint").alias("weather_airports"),
            F.coalesce("flights_tracked", F.lit(0)).cast("bigint").alias("flights_tracked"),
        )
    )


def ingest_run_summary_sql(live_sql: str, observations_sql: str) -> str:
    """Reference SQL (DuckDB) for ``ingest_run_summary`` over the given live and
    observation queries."""
    return f"""
WITH live AS ({live_sql}),
observations AS ({observations_sql}),
times AS (
    SELECT date_trunc('hour', fetched_at) AS run_hour, fetched_at FROM
        (SELECT poll_id, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at FROM state_polls GROUP BY poll_id)
    UNION ALL
    SELECT date_trunc('hour', fetched_at), fetched_at FROM
        (SELECT call_id, ANY_VALUE(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))) AS fetched_at FROM weather_polls GROUP BY call_id)
),
starts AS (SELECT run_hour, MIN(fetched_at) AS started_at FROM times GROUP BY run_hour),
w AS (SELECT date_trunc('hour', fetched_at) AS run_hour, COUNT(*) AS n FROM observations GROUP BY 1),
l AS (SELECT date_trunc('hour', fetched_at) AS run_hour, COUNT(*) AS n FROM live GROUP BY 1)
SELECT s.run_hour, 'success' AS status, s.started_at,
       CAST(COALESCE(w.n, 0) AS BIGINT) AS weather_airports,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS flights_tracked
FROM starts s LEFT JOIN w ON w.run_hour = s.run_hour LEFT JOIN l ON l.run_hour = s.run_hour
"""


def flight_weather_sql(observations_sql: str) -> str:
    """Reference SQL (DuckDB) for ``flight_weather_features``: staged flights with
    the latest observation of their origin in the departure hour.

    ``observations_sql`` must yield accepted observations with ``call_id``.
    Also carries ``matched`` for the reports built on it.
    """
    from contrail.operators.staging import over_staged_sql

    return over_staged_sql(f"""
, observations AS ({observations_sql}),
hourly AS (
    SELECT * FROM (
        SELECT *, date_trunc('hour', fetched_at) AS obs_hour,
               ROW_NUMBER() OVER (PARTITION BY airport_code, date_trunc('hour', fetched_at)
                                  ORDER BY fetched_at DESC, call_id DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
f AS (
    SELECT airline_iata, origin_airport, destination_airport, year, month, day, scheduled_hour,
           departure_delay_min, is_delayed,
           CAST(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS TIMESTAMP)
               + to_hours(scheduled_hour) AS departure_hour
    FROM stage_flights
)
SELECT f.*, h.temp_f, h.wind_speed_mph, h.visibility_m, h.weather_main, h.rain_1h_mm, h.snow_1h_mm,
       h.obs_hour IS NOT NULL AS matched
FROM f LEFT JOIN hourly h ON h.airport_code = f.origin_airport AND h.obs_hour = f.departure_hour
""")


def flight_weather_features_sql(observations_sql: str) -> str:
    """Reference SQL (DuckDB) for ``flight_weather_features``."""
    return f"SELECT * EXCLUDE (matched) FROM ({flight_weather_sql(observations_sql)})"


def delay_by_weather_condition_sql(observations_sql: str) -> str:
    """Reference SQL (DuckDB) for ``delay_by_weather_condition``."""
    return f"""
SELECT weather_main, CAST(COUNT(*) AS BIGINT) AS flights, CAST(SUM(is_delayed) AS BIGINT) AS delayed_flights,
       SUM(is_delayed) / COUNT(*) AS delay_rate, AVG(departure_delay_min) AS avg_delay_min
FROM ({flight_weather_sql(observations_sql)}) WHERE matched GROUP BY weather_main
"""


def precipitation_delay_rates_sql(observations_sql: str) -> str:
    """Reference SQL (DuckDB) for ``precipitation_delay_rates``."""
    return f"""
WITH m AS (SELECT * FROM ({flight_weather_sql(observations_sql)}) WHERE matched),
g AS (
    SELECT origin_airport,
           COUNT(*) FILTER (WHERE rain_1h_mm > 0 OR snow_1h_mm > 0) AS wet_flights,
           SUM(is_delayed) FILTER (WHERE rain_1h_mm > 0 OR snow_1h_mm > 0) AS wet_delayed,
           COUNT(*) FILTER (WHERE rain_1h_mm = 0 AND snow_1h_mm = 0) AS dry_flights,
           SUM(is_delayed) FILTER (WHERE rain_1h_mm = 0 AND snow_1h_mm = 0) AS dry_delayed
    FROM m GROUP BY origin_airport
)
SELECT origin_airport, CAST(wet_flights AS BIGINT) AS wet_flights, wet_delayed / wet_flights AS wet_delay_rate,
       CAST(dry_flights AS BIGINT) AS dry_flights, dry_delayed / dry_flights AS dry_delay_rate
FROM g
"""
