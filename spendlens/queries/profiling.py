"""Queries that profile the tables with exact or approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import audit
from spendlens.operators import cleaning, profiling, sketches
from spendlens.queries.data import QueryInputs
from spendlens.schemas import LOADED_TABLES
from spendlens.sources.namespace import Namespace


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count and cardinality. Also save amount, date and budget profiles."""
    inputs = QueryInputs(spark, data_dir)
    return audit.profile_raw_tables(
        Namespace.fresh(spark, "audit"),
        inputs.expenses_raw,
        inputs.budget,
        inputs.areas,
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the area catalog, raw ledger and budget."""
    inputs = QueryInputs(spark, data_dir)
    return profiling.row_counts(
        {spec.name: inputs.read(spec) for spec in LOADED_TABLES}
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the raw ledger."""
    return profiling.null_counts(QueryInputs(spark, data_dir).expenses_raw)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of areas, expense types, vendors and approvers in the raw ledger."""
    return profiling.distinct_counts(
        QueryInputs(spark, data_dir).expenses_raw,
        profiling.CATEGORY_COLUMNS["expenses_raw"],
    )


def budget_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of areas, month names and currencies in the budget."""
    return profiling.distinct_counts(
        QueryInputs(spark, data_dir).budget, profiling.CATEGORY_COLUMNS["budget"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, null count and cardinality of each budget column."""
    budget = QueryInputs(spark, data_dir).budget
    return profiling.column_profile(budget, budget.columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw amounts: range, mean, dispersion, exact median and negative count."""
    return profiling.numeric_summary(QueryInputs(spark, data_dir).amounts)


def quarter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw expenses per quarter using the two-digit-year rules; unparsed dates get a null quarter."""
    return profiling.quarter_histogram(
        cleaning.parse_short_dates(QueryInputs(spark, data_dir).expenses_raw)
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the raw ledger using the two-digit-year rules."""
    return profiling.date_coverage(
        cleaning.parse_short_dates(QueryInputs(spark, data_dir).expenses_raw)
    )


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date and amount formats in the raw ledger and show which fail to parse."""
    return profiling.value_shape_profile(QueryInputs(spark, data_dir).expenses_raw)


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned ledger to show fixed and remaining issues."""
    raw = QueryInputs(spark, data_dir).expenses_raw
    with_row_ids = cleaning.add_dates_and_row_ids(
        raw.drop("area_id", "area_label", "vendor")
    )
    return profiling.clean_profile(
        with_row_ids.transform(cleaning.parse_money).transform(cleaning.fill_labels)
    )


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned column's null and distinct counts before and after cleaning."""
    return profiling.cleaning_effect(QueryInputs(spark, data_dir).expenses_raw)


def monthly_budget_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of budgeted areas and the total approved budget per month."""
    return profiling.monthly_budget_coverage(QueryInputs(spark, data_dir).budget)


def budget_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the annual budget across all areas."""
    return profiling.budget_total(QueryInputs(spark, data_dir).budget)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, areas, types, vendors and approvers in one pass without a large shuffle."""
    return sketches.approx_distinct_counts(QueryInputs(spark, data_dir).expenses_raw)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts, per expense type and overall."""
    return sketches.approx_amount_quantiles(QueryInputs(spark, data_dir).amounts)


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that appear in at least 0.5% of expenses, without counting every vendor."""
    return sketches.approx_frequent_vendors(QueryInputs(spark, data_dir).expenses_raw)


def approx_vendor_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's distinct vendor count, per quarter and overall, from stored monthly sketches."""
    monthly = sketches.monthly_vendor_sketches(
        cleaning.parse_dates(QueryInputs(spark, data_dir).expenses_raw)
    )
    return sketches.vendor_counts(
        Namespace.fresh(spark, "sketches").replace("vendor_sketches", monthly)
    )
