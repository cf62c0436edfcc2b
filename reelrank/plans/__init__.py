"""Predefined queries. Each takes a Spark session and a folder of ``<table>.parquet`` files.

A query that wraps a job writes the job's output to a scratch folder under ``spark.checkpoint.dir``,
then reads it back and returns it. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL, which the tests use as a reference.
"""
