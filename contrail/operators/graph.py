"""Route-network analysis on the airports graph, as iterative DataFrame jobs.

Edges are the distinct airport pairs flown, so their number is bounded by
routes, not flights. Each round is a join plus an aggregate; the state is
checkpointed to the shared folder every round, so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.staging import over_staged_sql
from contrail.session import shared_dir


def route_edges(staged: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs of staged flights with both codes known."""
    return (
        staged.filter(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
        .distinct()
    )


def airport_vertices(staged: DataFrame) -> DataFrame:
    """Every non-NULL origin or destination code."""
    origins = staged.select(F.col("origin_airport").alias("v"))
    dests = staged.select(F.col("destination_airport").alias("v"))
    return origins.union(dests).filter(F.col("v").isNotNull()).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(airport, component, size): component is the smallest code reachable
    through links in either direction.

    Min-label propagation along edges, plus a shortcut step that replaces a
    label by the label its label had in the previous round, repeated until no
    label changes; one checkpoint per round.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    links = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = links.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    while True:
        offered = links.join(labels, links["src"] == labels["v"]).select(
            links["dst"].alias("v"), labels["label"]
        )
        spread = labels.union(offered).groupBy("v").agg(F.min("label").alias("label"))
        of_label = labels.select(F.col("v").alias("label"), F.col("label").alias("label_of_label"))
        hop = spread.join(of_label, "label", "left").select(
            "v", F.least(F.col("label"), F.coalesce("label_of_label", "label")).alias("label")
        )
        updated = hop.checkpoint()
        before = labels.select("v", F.col("label").alias("old"))
        changed = updated.join(before, "v").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("airport"), F.col("label").alias("component"), F.col("size").cast("bigint")
    )


def busiest_origin(staged: DataFrame) -> str | None:
    """The origin code with the most staged rows (ties to the smallest code)."""
    top = (
        staged.filter(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport").count()
        .orderBy(F.col("count").desc(), F.col("origin_airport"))
        .limit(1).collect()
    )
    return top[0]["origin_airport"] if top else None


def reach_legs(edges: DataFrame, hub: str) -> DataFrame:
    """(airport, legs): fewest directed legs from ``hub``; hub has 0.

    Breadth-first search: each round joins the frontier with the edges and
    keeps airports not reached before.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(hub, 0)], "airport string, legs int").checkpoint()
    frontier = reached.select("airport")
    for level in itertools.count(1):
        step = (
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(edges["dst"].alias("airport")).distinct()
            .join(reached.select("airport"), "airport", "left_anti")
            .checkpoint()
        )
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step.select("airport", F.lit(level).alias("legs"))).checkpoint()
        frontier = step
    return reached


# Reference SQL (DuckDB) for the graph jobs, over the staged flights
# (``stage_flights``), written as recursive queries.

ROUTE_COMPONENTS_SQL = over_staged_sql("""
, vertices AS (
    SELECT origin_airport AS v FROM stage_flights WHERE origin_airport IS NOT NULL
    UNION SELECT destination_airport FROM stage_flights WHERE destination_airport IS NOT NULL
),
links AS (
    SELECT origin_airport AS a, destination_airport AS b FROM stage_flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    UNION SELECT destination_airport, origin_airport FROM stage_flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
reach(v, u) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT r.v, l.b FROM reach r JOIN links l ON l.a = r.u
),
labels AS (SELECT v, MIN(u) AS component FROM reach GROUP BY v)
SELECT v AS airport, component, CAST(COUNT(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM labels
""", recursive=True)

HUB_REACH_LEGS_SQL = over_staged_sql("""
, hub AS (
    SELECT origin_airport AS h FROM stage_flights WHERE origin_airport IS NOT NULL
    GROUP BY origin_airport ORDER BY COUNT(*) DESC, origin_airport LIMIT 1
),
edges AS (
    SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM stage_flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
bfs(airport, legs) AS (
    SELECT h, 0 FROM hub
    UNION
    SELECT e.b, f.legs + 1 FROM bfs f JOIN edges e ON e.a = f.airport
    WHERE f.legs < (SELECT COUNT(*) FROM (SELECT a FROM edges UNION SELECT b FROM edges))
)
SELECT airport, CAST(MIN(legs) AS INTEGER) AS legs FROM bfs GROUP BY airport
""", recursive=True)
