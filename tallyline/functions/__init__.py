"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""
