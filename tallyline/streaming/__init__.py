"""Structured Streaming versions of the jobs.

Delivered files land in a folder as Parquet line tables (``source, line_no,
value, loaded_at``).  Each job reads that folder as a stream and keeps running
totals, or rows that wait for a match, in Spark's checkpointed state.  What a
micro-batch changes becomes one partition of a stored Parquet table, which is
replaced if the batch is repeated after a failure, so nothing counts twice.
"""
