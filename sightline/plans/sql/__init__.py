"""Reference implementations of the queries in plain DuckDB SQL over views of the input tables.

The library never runs this SQL. Tests compare each query's output against its reference here, so the
statements favour readability over performance.
"""
