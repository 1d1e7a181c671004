"""End-to-end jobs.

Each job is a plain function from input DataFrames to a result DataFrame,
plus a ``*_from(spark, tables_dir)`` form that reads the delivered line
tables (``tables_dir/<table>.parquet``) and a ``write_*`` form where the job
publishes text output.
"""
