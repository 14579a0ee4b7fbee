"""Structured Streaming jobs: window averages under a watermark appended to a
Parquet folder, and per-meter energy registers carried across micro-batches."""
