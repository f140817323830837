"""Predefined queries that run the library's jobs with default settings on a directory of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a
new scratch location under the shared directory. The ``*_sql`` modules provide independent
reference implementations in DuckDB SQL, and the tests compare the results.
"""
