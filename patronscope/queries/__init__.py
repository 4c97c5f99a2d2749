"""Predefined queries. Each function takes ``(spark, input_dir)`` and returns a DataFrame.

The ``*_sql`` modules provide DuckDB SQL reference implementations that the tests compare against.
"""
