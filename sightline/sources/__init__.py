"""Readers and writers for input tables, CSV files, workbooks and incrementally maintained tables."""
