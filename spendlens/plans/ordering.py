"""Distributed row numbering and running aggregates.

A window function sends all rows of a group, or of the whole table, to one task. This module instead
range-partitions the rows into slices of similar size, processes each slice independently, and uses
one summary per slice to carry results forward to later slices.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.plans.lookups import join_null_safe
from spendlens.plans.shapes import (
    nested_literal,
    content_hash,
    shuffle_partitions,
    sort_partitions,
)
from spendlens.sources.scratch import materialize

SLICE = "_slice"

# A slice larger than this multiple of the average partition size is too skewed for one task.
_SKEW_THRESHOLD = 1.5

_SAMPLES_PER_SLICE = 500

# Beyond one task per core, slices are packed into tasks of about this many rows.
_MIN_ROWS_PER_TASK = 100_000

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame, order: Order, dst: str, first: int = 1, row_count: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order``.

    Ties are broken by a content hash, so the result is independent of input partitioning. That hash,
    plus the source partition ID for exact duplicates, also spreads a hot key over several slices.
    Pass ``row_count``, even an estimate, to add slices when the session has too few shuffle partitions.
    """
    num_partitions = sort_partitions(df, row_count)
    # Spark coalesces small partitions only when no explicit partition count is given.
    partition_args = [num_partitions] if num_partitions > shuffle_partitions(df) else []
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order, content_hash(df), "_source")
        .withColumn("_content", content_hash(df))
        .sortWithinPartitions(*order, "_content", "_source")
        .select(
            *df.columns,
            F.spark_partition_id().alias(SLICE),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    materialized = materialize(sorted_df, "zstd")
    slice_stats = sorted(
        materialized.groupBy(SLICE).agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE] + 1 if slice_stats else 0)
    next_number = first
    for slice_id, first_position, size in slice_stats:
        offsets[slice_id] = next_number - first_position
        next_number += size
    return materialized.select(
        (F.col("_position") + _lookup_by_slice(offsets)).alias(dst), *df.columns
    )


def number_rows_by_key(
    df: DataFrame, key: str, tiebreakers: Order, dst: str, row_count: int | None = None
) -> DataFrame:
    """Like ``number_rows``, but order by a numeric ``key`` and ``tiebreakers`` without materializing the rows.

    Two scans of ``key`` determine the slice bounds and sizes, so ``df`` must be deterministic. Only
    slices skewed by a hot key fall back to ``number_rows``, which can split them.
    Pass ``row_count``, even an estimate, to avoid a third scan.
    """
    row_count = df.count() if row_count is None else row_count
    num_partitions = sort_partitions(df, row_count)
    bounds = _compute_range_bounds(df, key, num_partitions, row_count)
    sliced = _with_key_slice(df, key, bounds)
    counts_by_slice = dict(sliced.groupBy(SLICE).count().collect())
    sizes = [counts_by_slice.get(slice_id, 0) for slice_id in range(len(bounds) + 1)]
    skewed_slices = [
        slice_id
        for slice_id, size in enumerate(sizes)
        if size > _SKEW_THRESHOLD * sum(sizes) / num_partitions
    ]
    is_skewed = F.col(SLICE).isin(skewed_slices)

    num_tasks = min(
        len(sizes),
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            sum(sizes) // _MIN_ROWS_PER_TASK,
        ),
    )
    offsets, rows_in_task = [], [0] * num_tasks
    for slice_id, (size, first) in enumerate(zip(sizes, accumulate(sizes, initial=1))):
        offsets.append(first - rows_in_task[slice_id % num_tasks])
        rows_in_task[slice_id % num_tasks] += 0 if slice_id in skewed_slices else size
    # The low 33 bits give the row's index in the task's sorted output. A window would buffer all the rows again.
    index_in_task = F.monotonically_increasing_id() % 2**33
    numbered = (
        sliced.filter(~is_skewed)
        .repartitionById(num_tasks, F.col(SLICE))
        .sortWithinPartitions(key, *tiebreakers, content_hash(df))
        .withColumn(dst, index_in_task + _lookup_by_slice(offsets))
    )
    if skewed_slices:
        skewed_offsets = accumulate(
            0 if slice_id in skewed_slices else size
            for slice_id, size in enumerate(sizes)
        )
        skewed_row_count = sum(sizes[slice_id] for slice_id in skewed_slices)
        skewed_numbered = number_rows(
            sliced.filter(is_skewed).drop(SLICE),
            [key, *tiebreakers],
            dst,
            row_count=skewed_row_count,
        )
        renumbered = _with_key_slice(skewed_numbered, key, bounds).withColumn(
            dst, F.col(dst) + _lookup_by_slice(skewed_offsets)
        )
        numbered = numbered.unionByName(renumbered)
    return numbered.select(dst, *df.columns)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, dst: str
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. ``value`` must not be null."""
    partials = _partial_running_aggregates(df, keys, order, F.sum, value)
    return partials.select(
        *df.columns, (F.col("_own") + F.coalesce("_carried", F.lit(0))).alias(dst)
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, dst: str
) -> DataFrame:
    """Add the running maximum of ``value`` per group, including the current row and ignoring nulls."""
    partials = _partial_running_aggregates(df, keys, order, F.max, value)
    return partials.select(*df.columns, F.greatest("_own", "_carried").alias(dst))


def _partial_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregate: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add the running aggregate within each slice (``_own``) and the aggregate of earlier slices (``_carried``).

    ``order`` must be unique within each group, since range partitioning cannot split tied rows.
    """
    # Range bounds are sampled, so materialize the slices to give both downstream reads the same partitioning.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn(SLICE, F.spark_partition_id())
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    prefix_aggs = (
        sliced.groupBy(*keys, SLICE)
        .agg(aggregate(value).alias("_subtotal"))
        .select(
            *keys,
            SLICE,
            aggregate("_subtotal").over(preceding_slices).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_aggs = sliced.withColumn("_own", aggregate(value).over(running_window))
    return join_null_safe(local_aggs, F.broadcast(prefix_aggs), [*keys, SLICE], "left")


def _compute_range_bounds(
    df: DataFrame, key: str, num_slices: int, row_count: int
) -> list[float]:
    """Compute range bounds for about ``num_slices`` equal slices. A hot key spanning several gets its own slice."""
    # The bounds affect only load balance, never the row numbers, so a fixed-size sample is enough.
    sample = df.select(key).sample(
        min(num_slices * _SAMPLES_PER_SLICE / max(row_count, 1), 1.0), seed=0
    )
    quantiles = sample.approxQuantile(
        key, [index / num_slices for index in range(num_slices)], 0.05 / num_slices
    )
    hot_key_bounds = [
        math.nextafter(bound, math.inf)
        for bound, next_bound in pairwise(quantiles)
        if bound == next_bound
    ]
    return sorted({*quantiles[1:], *hot_key_bounds})


def _with_key_slice(df: DataFrame, key: str, bounds: list[float]) -> DataFrame:
    """Add ``SLICE``, the number of bounds less than or equal to the key. Null keys go to slice 0."""
    if not bounds:
        return df.withColumn(SLICE, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol=key,
        outputCol=SLICE,
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn(
        SLICE, F.coalesce(F.col(SLICE).cast("int"), F.lit(0))
    )


def _lookup_by_slice(values: Iterable[int]) -> Column:
    """Return the element of ``values`` at the row's slice index."""
    return nested_literal(list(values), "array<bigint>")[F.col(SLICE)]
