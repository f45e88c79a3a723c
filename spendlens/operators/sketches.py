"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle the whole ledger."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlens.functions.money import sum_counts
from spendlens.operators.periods import require_present, with_period
from spendlens.schemas import AREA_MONTH, MONEY

IDENTIFYING_COLUMNS = ("expense_id", "area_id", "expense_type", "vendor", "approver")
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A merged theta sketch keeps the 2**bits smallest hashes, so it is unaffected by row order and duplicates.
# It is exact below that many distinct values; above it, the standard error is 0.8% at 14 bits and 1.1% at 13.
_LEDGER_SKETCH_BITS = 14
_MONTH_SKETCH_BITS = 13

# KLL quantile sketch size. The sketch is exact up to this many values; above it, the rank error is about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384

# Top-k sketch capacity. The error in a vendor's count is less than 3.5 * total rows / capacity.
_VENDORS_TRACKED = 10_000

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs = [
        F.struct(
            F.count(name).alias("rows"),
            _sketch(name, _LEDGER_SKETCH_BITS).alias("sketch"),
        ).alias(name)
        for name in cols
    ]
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_counts(f"{name}.rows").alias("non_null_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg(f"{name}.sketch", _LEDGER_SKETCH_BITS)
            ).alias("approx_distinct"),
        )
        for name in cols
    ]
    return (
        _group_for_partial_merge(df)
        .agg(*partial_aggs)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def approx_amount_quantiles(expenses: DataFrame) -> DataFrame:
    """Estimate the median and upper amount quantiles per expense type, plus an overall row with a null type."""
    cents = (F.col("amount") * 100).cast("long")

    def estimate_quantile(rank: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(15,0)"
            )
            / 100
        ).cast(MONEY)

    return (
        _group_for_partial_merge(require_present(expenses, ["amount"]), "expense_type")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("expense_type")
        .agg(
            F.sum("rows").alias("amount_count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .withColumns(
            {name: estimate_quantile(rank) for name, rank in AMOUNT_QUANTILES.items()}
        )
        .drop("sketch")
    )


def approx_frequent_vendors(expenses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every vendor with at least ``min_share`` of the non-null vendor rows, and possibly a few just below."""
    threshold = min_share - 3.5 / _VENDORS_TRACKED
    if threshold * _VENDORS_TRACKED < 1:
        raise ValueError(f"a share of {min_share} is within the error of the estimate")
    merged_sketch = f"approx_top_k_combine(sketch, {_VENDORS_TRACKED})"
    top_vendors = F.expr(
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(1 / threshold)})"
    )
    return (
        _group_for_partial_merge(require_present(expenses, ["vendor"]))
        .agg(
            F.expr(f"approx_top_k_accumulate(vendor, {_VENDORS_TRACKED}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that input with no vendors yields no rows instead of an unreadable empty sketch.
        .groupBy(F.lit(True))
        .agg(top_vendors.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(F.inline("leaders").alias("vendor", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )


def monthly_vendor_sketches(expenses: DataFrame) -> DataFrame:
    """Return the row count and a mergeable vendor sketch (at most 128 KiB) per area and month."""
    valid_expenses = require_present(expenses, ["area_id", "vendor", "expense_date"])
    return (
        with_period(valid_expenses, date_col="expense_date", grain="month")
        .groupBy(AREA_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            _sketch("vendor", _MONTH_SKETCH_BITS).alias("vendors"),
        )
    )


def vendor_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors per area and quarter from monthly sketches. A null quarter marks the area total."""
    merged_sketch = F.theta_union_agg("vendors", _MONTH_SKETCH_BITS)
    return (
        with_period(sketches, month_col="month_num")
        .groupingSets([["area_id", "quarter"], ["area_id"]], "area_id", "quarter")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_vendors"),
        )
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group", *keys)


def _sketch(col: str, bits: int) -> Column:
    # Hash first because the sketch ignores empty strings, which count as values here.
    return F.theta_sketch_agg(F.when(F.isnotnull(col), F.xxhash64(col)), bits)
