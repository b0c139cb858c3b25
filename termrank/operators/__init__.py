"""Operators: DataFrame-in, DataFrame-out steps of indexing and search."""
