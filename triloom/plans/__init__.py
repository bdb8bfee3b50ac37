"""Reports and jobs, one package per domain.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a
directory of Parquet tables, and a ``duckdb_sql`` module with the equivalent SQL queries.
"""
