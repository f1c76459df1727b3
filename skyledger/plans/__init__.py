"""Jobs and reports, with one package per domain.

In each package, the modules operate on DataFrames and explicit paths, ``queries`` binds them to
the tables in a data directory, and ``sql`` provides equivalent DuckDB queries for the tests.
"""
