"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

A data directory contains ``txn_train``, ``txn_valid``, ``txn_valid2``, ``txn_test``,
``txn_csv_lines``, ``requested_keys``, ``label_releases`` and ``member_scores``, each as
``<name>.parquet``. Queries write any output to the application's subdirectory of the shared
scratch directory; to choose the output paths, call the jobs in ``swipesift.plans`` and
``swipesift.streaming`` directly.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a simple reference
implementation in DuckDB's dialect. The tests check that both return the same results.
"""
