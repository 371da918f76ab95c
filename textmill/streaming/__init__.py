"""Incremental versions of the counting and labelling jobs (Structured Streaming).

Posts arrive as Parquet files in a landing folder.  Every job counts each
post once, using its earliest observation, keeps its progress and state in a
checkpoint folder, and publishes through an idempotent per-batch changelog,
so a stop and restart neither loses nor double-counts rows.
"""
