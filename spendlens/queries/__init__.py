"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a new namespace under ``spark.checkpoint.dir`` and never modify their
inputs. To write the tables to a custom location, call the underlying job directly.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides an independent cross-check.
"""
