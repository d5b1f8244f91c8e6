"""Batch jobs and reports, organized by domain.

Each module provides reusable functions that operate on DataFrames or a `Lake`, plus one `(spark, data_dir)` entry
point per query that applies them to the input tables. `NAME.sql` next to a module is the equivalent DuckDB query.
"""
