"""Structured Streaming: message and file sources, running totals with state, lateness,
revision tables and the streaming leaderboard jobs.

Sinks are Parquet file sinks or catalog tables in append mode: the file sink commits each
micro-batch exactly once, so a retried batch never adds rows twice, and checkpoints make
every query resumable after a stop.
"""
