"""Hand-built raw flight rows that cover the staging and summary edge cases."""

from __future__ import annotations

from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA


def flight(**values):
    """One raw flight row; unspecified columns are NULL, date and status valid."""
    row = dict.fromkeys(FLIGHT_COLUMNS)
    row.update(year=2025, month=3, day=10, day_of_week=1, cancelled=0, diverted=0,
               airline="AA", origin_airport="ORD", destination_airport="LAX",
               scheduled_departure="0930", departure_delay=0.0, distance=800.0)
    row.update(values)
    return tuple(row[c] for c in FLIGHT_COLUMNS)


def edge_flights(spark):
    rows = [
        flight(departure_delay=-5.0),
        flight(departure_delay=14.0),
        flight(departure_delay=15.0),
        flight(departure_delay=None),
        flight(scheduled_departure="0005"),
        flight(scheduled_departure="2400"),
        flight(scheduled_departure=None),
        flight(cancelled=1),
        flight(cancelled=None),
        flight(year=None),
        flight(month=0),
        flight(month=13),
        flight(month=None),
        flight(day=0),
        flight(day=32),
        flight(day=None),
        flight(month=2, day=31),
        flight(diverted=1),
        flight(departure_delay=99.0),
        flight(departure_delay=99.0),
        flight(airline="  UA  ", origin_airport=" SFO", destination_airport="DEN "),
        flight(airline="AA\t"),
        flight(airline="   "),
        flight(airline=None),
        flight(destination_airport=None),
        flight(origin_airport="ord"),
        flight(day_of_week=None),
    ]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)
