"""Operators that prepare text and vectors for training language models.

Each module holds one operator.  Its general function takes and returns
DataFrames; the ``*_from`` function beside it reads a delivered table and
returns one summary row per document, vector or query.
"""
