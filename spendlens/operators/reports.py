"""Report presentation: sorting, pagination, top-k rows and dashboard filters.

A sort order is a sequence of column names, with a leading ``-`` for descending. Nulls always sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import total
from spendlens.plans.ordering import number_rows

QUARTERLY_ORDER = ("area_name", "quarter", "division", "total_actual", "total_budget")
OVERSPEND_ORDER = ("-variance", "area_name", "quarter", "total_actual", "total_budget")
SPEND_BY_TYPE_ORDER = ("area_name", "quarter", "-total_actual", "expense_type")
MONTHLY_ORDER = (
    "month_num",
    "variance",
    "area_name",
    "division",
    "month_name",
    "expense_type",
    "total_budget",
)


def sort_report(report: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the report for presentation."""
    return report.orderBy(*_sort_keys(order_by))


def add_line_numbers(report: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``report_line`` row number so the report can be paginated with a range filter."""
    return number_rows(report, _sort_keys(order_by), "report_line")


def preview_rows(
    report: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows of a report. Without ``order_by``, the rows are arbitrary."""
    return (sort_report(report, order_by) if order_by else report).limit(n)


def top_overspend(quarterly: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` area-quarters by signed variance, even if fewer than ``k`` are over budget."""
    return preview_rows(quarterly.drop("division"), k, OVERSPEND_ORDER)


def available_quarters(quarterly: DataFrame) -> DataFrame:
    """Return the report's distinct quarters in ascending order."""
    return quarterly.select("quarter").distinct().orderBy("quarter")


def quarter_slice(quarterly: DataFrame, quarter: int | None) -> DataFrame:
    """Filter the report to one quarter. The result is empty if ``quarter`` is ``None``."""
    return quarterly.filter(F.col("quarter") == F.lit(quarter))


def variance_series(quarterly: DataFrame, quarter: int | None) -> DataFrame:
    """Return the area names and variances for one quarter's bar chart."""
    return quarter_slice(quarterly, quarter).select("area_name", "variance")


def period_summary(report: DataFrame, period_col: str) -> DataFrame:
    """Summarize a variance report by ``period_col``: row count, over-budget row count and total spending."""
    return report.groupBy(F.col(period_col).alias("period")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("variance") > 0).alias("over_budget_rows"),
        total("total_actual").alias("total_actual"),
    )


def _sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]
