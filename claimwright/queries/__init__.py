"""Predefined queries: each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write intermediate tables use a new scratch directory; call the underlying job in
``claimwright.plans`` to choose the location. Each ``*_sql`` module provides DuckDB SQL equivalents of
its sibling module's queries, and the tests compare the results.
"""
