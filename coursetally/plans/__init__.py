"""Course shop analytics, implemented as DataFrame transformations.

In each subject area, `queries` runs them on a directory of raw tables, and `sql` provides equivalent
DuckDB reference queries for the tests.
"""
