"""Predefined queries for a retailer's migration from Oracle to PostgreSQL.

Each query takes a SparkSession and a directory of migration tables stored as ``NAME.parquet``,
and returns a DataFrame. Queries that run a job write to scratch space and never modify the input
directory. The ``*_sql`` modules define the expected result of each query in DuckDB SQL.
"""
