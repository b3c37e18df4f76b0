"""Route-network jobs over the staged flights of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import graph, traffic
from contrail.plans.history import raw_flights, staged_flights


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected networks of airports linked by flown routes (direction ignored)."""
    staged = staged_flights(spark, data_dir)
    return graph.connected_components(graph.airport_vertices(staged), graph.route_edges(staged))


def hub_reach_legs(spark: SparkSession, data_dir: str, hub: str | None = None) -> DataFrame:
    """Fewest flown legs from a hub (default: the busiest origin) to every
    reachable airport."""
    staged = staged_flights(spark, data_dir)
    if hub is None:
        hub = graph.busiest_origin(staged)
        if hub is None:
            return spark.createDataFrame([], "airport string, legs int")
    return graph.reach_legs(graph.route_edges(staged), hub)


def earliest_arrivals(spark: SparkSession, data_dir: str, hub: str | None = None) -> DataFrame:
    """The soonest scheduled arrival at each airport on each day from a hub (default: the busiest origin)."""
    hub = hub or graph.busiest_origin(staged_flights(spark, data_dir))
    return traffic.earliest_arrivals(raw_flights(spark, data_dir), hub or "")
