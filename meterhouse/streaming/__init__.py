"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one directory, so restarting it with the same
directory resumes it. All writes are idempotent, because Spark replays the last batch on restart.

Duplicates and reversals may arrive months late, so no job uses a watermark. State that must be
retained indefinitely is kept in Parquet tables partitioned by pickup time, rather than in a state
store that would grow with every trip. Each batch reads only the days it affects.
"""
