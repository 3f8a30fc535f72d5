"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries write any output to the application's scratch directory. To keep that output, call the
underlying job or stored result with your own output directory.
"""
