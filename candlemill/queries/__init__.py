"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries that run a job write to a scratch lake and read the output back. Each module has a matching
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
