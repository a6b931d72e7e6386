"""Loads, models and reports, organized by domain.

Each module has two layers. The first contains transformations, which take and return DataFrames,
and jobs, which take a :class:`~chartroom.sources.lake.Lake`. The second contains queries with the
signature ``(spark, data_dir)``, which apply these to a directory of tables. Queries that write
use a sandbox and leave the input directory unchanged.

Each package's ``sql`` module provides equivalent DuckDB queries for the tests.
"""
