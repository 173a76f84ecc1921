"""Streaming jobs that incrementally update a table from Parquet files landing in ``inbox``.

Each call processes all available files in micro-batches and returns the table. Calling it again
with the same ``output`` resumes from the checkpoint with exactly-once semantics, even after a
crash. Without an inbox, a job backfills from a snapshot of the source table. A table that is
already a directory of many files can be used directly as the inbox, which avoids the copy.
"""
