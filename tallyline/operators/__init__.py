"""Composable DataFrame operators (DataFrame in, DataFrame out).

Each operator is meant for ``df.transform(...)`` chains and uses only Spark's
built-in expressions, so Catalyst can push filters and column pruning
through it and keep it inside whole-stage code generation.
"""
