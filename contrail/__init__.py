"""Airline on-time analytics on Apache Spark.

The package turns historical flight records and landed live-feed responses
(aircraft positions, airport weather) into cleaned, labelled tables, per-flight
delay features and a compact delay summary. Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst prunes columns, pushes filters to the Parquet scan and plans the
shuffles.

Sub-packages:

- ``contrail.functions``: column expressions (labels, buckets, rounding, text).
- ``contrail.sources``: readers for tables, CSV deliveries and landed feeds.
- ``contrail.operators``: staging, statistics, summaries, feed decoding, graphs.
- ``contrail.plans``: whole jobs over a data folder (load, refresh, publish).
- ``contrail.streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
