"""Queries that compare actual spend with the budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import overspend, periods, reports, restatements, variance
from spendlens.queries.data import QueryInputs


def quarterly_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget variance by area and quarter."""
    inputs = QueryInputs(spark, data_dir)
    return variance.quarterly_variance(inputs.expenses, inputs.budget, inputs.areas)


def top_overspend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` area-quarters by amount over budget."""
    return reports.top_overspend(quarterly_variance(spark, data_dir), k)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the quarterly report for display by area name, then quarter."""
    return reports.sort_report(
        quarterly_variance(spark, data_dir), reports.QUARTERLY_ORDER
    )


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the quarterly report in display order."""
    return reports.preview_rows(
        quarterly_variance(spark, data_dir), rows, reports.QUARTERLY_ORDER
    )


def available_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct quarters in the quarterly report."""
    return reports.available_quarters(quarterly_variance(spark, data_dir))


def quarter_slice(spark: SparkSession, data_dir: str, quarter: int = 4) -> DataFrame:
    """Filter the report to one quarter. The filter is pushed down below the expense aggregation."""
    return reports.quarter_slice(quarterly_variance(spark, data_dir), quarter)


def variance_series(spark: SparkSession, data_dir: str, quarter: int = 1) -> DataFrame:
    """Return area names and variances for one quarter's bar chart."""
    return reports.variance_series(quarterly_variance(spark, data_dir), quarter)


def company_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide budget variance by quarter."""
    inputs = QueryInputs(spark, data_dir)
    return variance.company_variance(inputs.expenses, inputs.budget)


def spend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by area, quarter and expense type. There is no budget at this grain."""
    inputs = QueryInputs(spark, data_dir)
    return variance.spend_by_type(inputs.expenses, inputs.areas)


def sorted_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full expense type breakdown with line numbers in display order, for pagination."""
    return reports.add_line_numbers(
        spend_by_type(spark, data_dir), reports.SPEND_BY_TYPE_ORDER
    )


def actuals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by area, year and quarter to expose unexpected years, which the reports do not separate."""
    group_keys = ["area_id", F.year("expense_date").alias("year")]
    totals = periods.actuals_by_period(
        QueryInputs(spark, data_dir).expenses, group_keys, row_count=F.count("*")
    )
    return totals.select("area_id", "year", "quarter", "row_count", "total_actual")


def variance_with_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly variance including unbudgeted spend, unspent budgets and unknown areas."""
    inputs = QueryInputs(spark, data_dir)
    return restatements.variance_with_unmatched(
        inputs.expenses, inputs.budget, inputs.areas
    )


def variance_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each area's quarterly variance comes from duplicate expenses."""
    inputs = QueryInputs(spark, data_dir)
    return restatements.variance_without_duplicates(inputs.expenses_raw, inputs.budget)


def variance_with_recovered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly variance including expenses dated with a two-digit year."""
    inputs = QueryInputs(spark, data_dir)
    return restatements.variance_with_recovered_dates(inputs.expenses, inputs.budget)


def pending_approval_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unapproved spend and flag where it alone puts an area over budget."""
    inputs = QueryInputs(spark, data_dir)
    return restatements.pending_approval_exposure(inputs.expenses, inputs.budget)


def division_variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up variance by division and quarter, by division, and overall."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.division_variance_rollup(
        inputs.expenses, inputs.budget, inputs.areas
    )


def overspend_drivers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` vendors by spend in each over-budget area-quarter."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.overspend_drivers(inputs.expenses, inputs.budget, k)


def variance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each area's quarter-over-quarter variance change to expense types and budget changes."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.variance_movement(inputs.expenses, inputs.budget)


def overspend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that are over budget for several consecutive months."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.overspend_streaks(inputs.expenses, inputs.budget)


def year_to_date_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly budget variance with year-to-date running totals."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.year_to_date_variance(inputs.expenses, inputs.budget)


def budget_exhaustion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each area exhausted its annual budget."""
    inputs = QueryInputs(spark, data_dir)
    return overspend.budget_exhaustion_date(inputs.expenses, inputs.budget)
