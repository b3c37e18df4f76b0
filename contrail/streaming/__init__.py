"""Structured Streaming jobs with checkpoints, idempotent per-batch writes and id ledgers."""
