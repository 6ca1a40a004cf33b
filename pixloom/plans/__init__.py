"""Predefined queries. Each takes ``(spark, data_dir)`` and reads the standard tables in that directory.

A query module's ``*_sql`` counterpart holds equivalent DuckDB SQL, which the tests use as a reference.
"""
