"""Small reshaping helpers shared by the operators."""

import json
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of ledger rows a task can sort in a few hundred megabytes of memory.
ROWS_PER_SORT = 1_000_000


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown on it, so later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, so filtering out
    null dates would parse every date twice. Generator output is not inlined, and filters on other
    columns are still pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def content_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return F.xxhash64(
        *[
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested constant of any size, encoded as JSON so it is a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_partitions(df: DataFrame, row_count: int) -> int:
    """Return the partition count needed to sort the rows without spilling, and at least ``shuffle_partitions``."""
    return max(shuffle_partitions(df), math.ceil(row_count / ROWS_PER_SORT))


def create_single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame of constants that can be written without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in values.items()]
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Apply ``union_by_name``, adding each DataFrame's name in a leading ``label`` column."""
    return union_by_name(
        *[df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()]
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row without a join."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
