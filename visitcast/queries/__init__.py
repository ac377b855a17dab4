"""Predefined queries over a directory of session tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate files are written to the shared scratch
directory. Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as an
independent reference implementation.
"""
