"""Data profiling: row counts, null counts, cardinality, amount statistics and coverage."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import value_pattern
from spendlens.functions.money import sum_counts, mean_amount, total
from spendlens.operators.cleaning import (
    fill_labels,
    parse_dates,
    parse_money,
    type_values,
)
from spendlens.plans.quantiles import band_counts, exact_quantiles
from spendlens.plans.shapes import combine_summaries, union_with_labels
from spendlens.sources.scratch import materialize

# The columns whose cardinality an audit reports, per table.
CATEGORY_COLUMNS = {
    "expenses_raw": ("area_id", "expense_type", "vendor", "approver"),
    "budget": ("area_id", "month_name", "currency"),
    "areas": (),
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables."""
    counts = {
        name: table.agg(F.count("*").alias("row_count"))
        for name, table in tables.items()
    }
    return union_with_labels(counts, "table_name")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return one row with ``total_rows`` and ``nulls_<column>`` counts. Blank strings do not count as null."""
    return df.agg(F.count("*").alias("total_rows"), *_null_counts(cols or df.columns))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row with exact counts of distinct non-null values, as ``distinct_<column>``."""
    return df.agg(*[F.count_distinct(name).alias(f"distinct_{name}") for name in cols])


def column_profile(df: DataFrame, distinct_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its data type, row count, null count and, for ``distinct_cols``, cardinality."""
    stats = null_counts(df)
    if distinct_cols:
        # Aggregate separately because distinct counts expand each input row once per counted column.
        stats = combine_summaries(stats, distinct_counts(df, distinct_cols))
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            "total_rows",
            F.col(f"nulls_{name}").alias("null_count"),
            (F.col(f"distinct_{name}") if name in distinct_cols else F.lit(None))
            .cast("long")
            .alias("distinct_count"),
        )
        for name, data_type in df.dtypes
    ]
    return stats.select(F.inline(F.array(*column_structs)))


def numeric_summary(df: DataFrame, col: str = "amount") -> DataFrame:
    """Summarize amounts in one row: min, max, mean, sample standard deviation, exact median and negative count.

    The scan that locates the median also computes per-band aggregates, which supply all other statistics.
    """
    band_aggregates = {
        "amounts": F.count(col),
        "amount_sum": F.sum(col),
        "lowest": F.min(col),
        "highest": F.max(col),
        "band_variance": F.var_pop(col),
    }
    bands = materialize(band_counts(df, [], col, **band_aggregates))
    mean = mean_amount("sum(amount_sum)", "sum(amounts)")
    stats = bands.agg(
        sum_counts("band_rows").alias("total_rows"),
        F.min("lowest").alias("min_amount"),
        F.max("highest").alias("max_amount"),
        mean.alias("avg_amount"),
        F.round(_combined_stddev(bands.agg(mean).first()[0]), 2).alias("stddev_amount"),
        sum_counts(F.when(F.col("highest") < 0, F.col("amounts"))).alias(
            "negative_count"
        ),
    )
    median = exact_quantiles(df, [], col, {"median": Decimal("0.5")}, bands)
    return combine_summaries(stats, median).select(
        "total_rows",
        "min_amount",
        "max_amount",
        "avg_amount",
        "stddev_amount",
        F.col("median").cast("decimal(16,3)").alias("median_amount"),
        "negative_count",
    )


def quarter_histogram(df: DataFrame, date_col: str = "short_date") -> DataFrame:
    """Count rows per calendar quarter. Undated rows are grouped under a null quarter."""
    return df.groupBy(F.quarter(date_col).alias("quarter")).agg(
        F.count("*").alias("row_count")
    )


def date_coverage(df: DataFrame, date_col: str = "short_date") -> DataFrame:
    """Return one row with the earliest and latest dates and the number of days between them."""
    min_date = F.min(date_col)
    max_date = F.max(date_col)
    return df.agg(
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        F.datediff(max_date, min_date).alias("coverage_days"),
    )


def value_shape_profile(raw: DataFrame) -> DataFrame:
    """Count total and successfully parsed rows for each raw date and amount format."""
    format_structs = [
        F.struct(
            F.lit(raw_col).alias("column_name"),
            value_pattern(F.col(raw_col)).alias("shape"),
            F.col(parsed_col).isNotNull().alias("parsed"),
        )
        for raw_col, parsed_col in (
            ("date_raw", "expense_date"),
            ("amount_raw", "amount"),
        )
    ]
    return (
        type_values(raw)
        .select(F.inline(F.array(*format_structs)))
        .groupBy("column_name", "shape")
        .agg(
            F.count("*").alias("row_count"), F.count_if("parsed").alias("parsed_count")
        )
    )


def clean_profile(expenses: DataFrame) -> DataFrame:
    """Summarize the cleaned ledger in one row from a single scan: nulls, negatives, distinct ids and amount statistics."""
    null_check_cols = ["amount", "expense_date", "cost_center", "expense_type"]
    bucket_stats = _aggregate_id_bitmaps(
        expenses,
        *_null_counts(null_check_cols),
        F.count_if(F.col("amount") < 0).alias("negative_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("amount_sum"),
    )
    count_cols = [
        "total_rows",
        *[f"nulls_{name}" for name in null_check_cols],
        "negative_count",
        "distinct_keys",
    ]
    return bucket_stats.agg(
        *[sum_counts(name).alias(name) for name in count_cols],
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        mean_amount("sum(amount_sum)", "sum(total_rows - nulls_amount)").alias(
            "avg_amount"
        ),
    )


def cleaning_effect(raw: DataFrame) -> DataFrame:
    """Compare null and distinct counts before and after cleaning for each filled or parsed column."""
    cleaned = {
        "date_raw": parse_dates(
            raw.withColumn("before", F.col("date_raw")), "before", "after"
        ),
        "amount_raw": parse_money(
            raw.withColumn("before", F.col("amount_raw")), "before", "after"
        ),
    }
    for label in ("cost_center", "expense_type", "approver"):
        cleaned[label] = fill_labels(raw.withColumn("before", F.col(label))).withColumn(
            "after", F.col(label)
        )
    return union_with_labels(
        {name: _profile_before_after(df) for name, df in cleaned.items()}, "column_name"
    )


def id_summary(expenses: DataFrame) -> DataFrame:
    """Summarize ``expense_uid`` in one row: total rows, exact distinct count, minimum and maximum."""
    bucket_stats = _aggregate_id_bitmaps(
        expenses,
        F.min("expense_uid").alias("first_uid"),
        F.max("expense_uid").alias("last_uid"),
    )
    return bucket_stats.agg(
        sum_counts("total_rows").alias("total_rows"),
        sum_counts("distinct_keys").alias("distinct_keys"),
        F.min("first_uid").alias("first_uid"),
        F.max("last_uid").alias("last_uid"),
    )


def monthly_budget_coverage(budget: DataFrame) -> DataFrame:
    """Return the row count, distinct area count and total budget per month name and number."""
    return budget.groupBy("month_name", "month_num").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("area_id").alias("areas_covered"),
        total("budget_amount").alias("total_budget"),
    )


def budget_total(budget: DataFrame) -> DataFrame:
    """Return one row with the annual budget across all areas, ignoring currency."""
    return budget.agg(total("budget_amount").alias("total_budget"))


def _null_counts(cols: Sequence[str]) -> list[Column]:
    return [F.count_if(F.isnull(name)).alias(f"nulls_{name}") for name in cols]


def _profile_before_after(df: DataFrame) -> DataFrame:
    # Cleaning is deterministic, so this yields one row per distinct raw value.
    value_counts = df.groupBy("before", "after").count()
    return value_counts.agg(
        *[
            sum_counts(F.when(F.isnull(name), F.col("count"))).alias(f"nulls_{name}")
            for name in ("before", "after")
        ],
        F.count("before").alias("distinct_before"),
        F.count_distinct("after").alias("distinct_after"),
    )


def _aggregate_id_bitmaps(expenses: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``total_rows``, ``distinct_keys`` and ``aggregates`` per bucket of 64 consecutive ``expense_uid`` values.

    Each bucket's ids are packed into one bitmap before the shuffle, so sequential ids shuffle a small
    fraction of the rows that ``count_distinct`` would.
    """
    id_bitmap = F.bit_or(F.expr("shiftleft(1L, CAST(expense_uid & 63 AS INT))"))
    return expenses.groupBy(F.shiftright("expense_uid", 6)).agg(
        F.count("*").alias("total_rows"),
        F.bit_count(id_bitmap).alias("distinct_keys"),
        *aggregates,
    )


def _combined_stddev(rounded_mean: Decimal | None) -> Column:
    """Compute the overall sample standard deviation from the within-band and between-band sums of squares."""
    # Center on the rounded mean before squaring to avoid catastrophic cancellation.
    deviation_sum = (F.col("amount_sum") - F.col("amounts") * F.lit(rounded_mean)).cast(
        "double"
    )
    ss_within = F.sum(F.col("amounts") * F.col("band_variance"))
    ss_between = F.sum(F.try_divide(deviation_sum**2, "amounts")) - F.try_divide(
        F.sum(deviation_sum) ** 2, F.sum("amounts")
    )
    return F.sqrt(F.try_divide(ss_within + ss_between, F.sum("amounts") - 1))
