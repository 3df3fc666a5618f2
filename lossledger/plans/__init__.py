"""Batch jobs, with one package per pipeline stage.

Each module defines functions over DataFrames or a store, followed by named queries that take
``(spark, data_dir)`` and run them on a data directory. A ``.sql`` file named after each query
provides a reference implementation in DuckDB SQL; the tests compare the two results.
"""
