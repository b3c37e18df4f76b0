"""Staging, statistics, summaries, features, reports, feed decoding, enrichment and route graphs,
as DataFrame-to-DataFrame functions."""
