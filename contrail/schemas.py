"""Fixed schemas of the flight record, the staged model and the two feeds.

Feed schemas are fixed on purpose: an all-NULL first batch must not decide a
column's type, and later appends must fit the table the first write created.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of the historical flight record, in delivery order.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.ShortType()),
    ("month", T.ByteType()),
    ("day", T.ByteType()),
    ("day_of_week", T.ByteType()),
    ("airline", T.StringType()),
    ("flight_number", T.IntegerType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.StringType()),
    ("departure_time", T.StringType()),
    ("departure_delay", T.FloatType()),
    ("taxi_out", T.FloatType()),
    ("wheels_off", T.StringType()),
    ("scheduled_time", T.FloatType()),
    ("elapsed_time", T.FloatType()),
    ("air_time", T.FloatType()),
    ("distance", T.FloatType()),
    ("wheels_on", T.StringType()),
    ("taxi_in", T.FloatType()),
    ("scheduled_arrival", T.StringType()),
    ("arrival_time", T.StringType()),
    ("arrival_delay", T.FloatType()),
    ("diverted", T.ByteType()),
    ("cancelled", T.ByteType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.FloatType()),
    ("security_delay", T.FloatType()),
    ("airline_delay", T.FloatType()),
    ("late_aircraft_delay", T.FloatType()),
    ("weather_delay", T.FloatType()),
]

FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

LABELLED_FLIGHT_SCHEMA = T.StructType(
    FLIGHT_SCHEMA.fields + [T.StructField("is_delayed", T.ByteType(), True)]
)
LABELLED_FLIGHT_COLUMNS = FLIGHT_COLUMNS + ["is_delayed"]

# The 23 columns of the staged (cleaned) flight model, in order.
STAGED_COLUMNS = [
    "airline_iata", "flight_number", "tail_number", "origin_airport",
    "destination_airport", "year", "month", "day", "day_of_week",
    "scheduled_hour", "departure_delay_min", "arrival_delay_min",
    "taxi_out_min", "air_time_min", "distance_miles", "weather_delay_min",
    "airline_delay_min", "late_aircraft_delay_min", "air_system_delay_min",
    "is_cancelled", "is_diverted", "is_delayed", "delay_minutes",
]

# Feature columns appended to the staged columns by the feature model.
FEATURE_COLUMNS = [
    "airline_delay_rate", "airline_avg_delay_min", "origin_delay_rate",
    "origin_avg_delay_min", "route_delay_rate", "route_avg_delay_min",
    "route_avg_air_time_min", "route_total_flights", "hour_delay_rate",
    "month_delay_rate", "dow_delay_rate", "time_of_day", "is_weekend",
    "distance_category",
]

SUMMARY_COLUMNS = [
    "dimension", "dimension_value", "total_flights", "delayed_flights",
    "delay_rate_pct", "avg_delay_min",
]

# Positions 0..16 of an aircraft state vector, with the type each decodes to.
STATE_VECTOR_FIELDS: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("baro_altitude", "double"),
    ("on_ground", "boolean"),
    ("velocity", "double"),
    ("true_track", "double"),
    ("vertical_rate", "double"),
    ("sensors", "array<int>"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
]

LIVE_FLIGHT_COLUMNS = [
    "icao24", "callsign", "airline_icao", "longitude", "latitude",
    "baro_altitude", "geo_altitude", "velocity", "true_track",
    "vertical_rate", "on_ground", "fetched_at",
]

LIVE_FLIGHT_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("airline_icao", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("geo_altitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WEATHER_COLUMNS = [
    "airport_code", "fetched_at", "temp_f", "humidity_pct", "pressure_hpa",
    "visibility_m", "wind_speed_mph", "wind_gust_mph", "wind_deg",
    "cloud_pct", "weather_main", "weather_desc", "rain_1h_mm", "snow_1h_mm",
]

WEATHER_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("temp_f", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("pressure_hpa", T.IntegerType()),
    T.StructField("visibility_m", T.IntegerType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("wind_gust_mph", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("cloud_pct", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_desc", T.StringType()),
    T.StructField("rain_1h_mm", T.DoubleType()),
    T.StructField("snow_1h_mm", T.DoubleType()),
])

# Landed envelopes of the two live feeds.
STATE_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WEATHER_POLL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FLIGHT_CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
