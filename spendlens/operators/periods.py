"""Aggregate daily spending and monthly budgets to a common time grain.

Aggregation always precedes joins. Joining first would duplicate each expense once per budget month
and shuffle the ledger on a join key that can be heavily skewed toward a single area.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import quarter_of_month
from spendlens.functions.money import difference, total
from spendlens.schemas import AREA_QUARTER

PERIOD_COLUMNS = {"quarter": "quarter", "month": "month_num"}


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), cols, df)


def filter_by_year(expenses: DataFrame, year: int) -> DataFrame:
    """Return expenses dated in the given calendar year."""
    return expenses.filter(
        F.col("expense_date").between(f"{year:04d}-01-01", f"{year:04d}-12-31")
    )


def with_period(
    df: DataFrame,
    date_col: str | None = None,
    month_col: str | None = None,
    grain: str = "quarter",
) -> DataFrame:
    """Add ``quarter`` or ``month_num`` from either a date or a month number. The year is ignored."""
    if (date_col is None) == (month_col is None):
        raise ValueError("give exactly one of date_col and month_col")
    if grain not in PERIOD_COLUMNS:
        raise ValueError(
            f"grain must be one of {sorted(PERIOD_COLUMNS)}, not {grain!r}"
        )
    month = F.month(date_col) if date_col else F.col(month_col)
    quarter = F.quarter(date_col) if date_col else quarter_of_month(month)
    return df.withColumn(
        PERIOD_COLUMNS[grain], quarter if grain == "quarter" else month
    )


def explode_months(df: DataFrame) -> DataFrame:
    """Explode each row into 12 rows, with ``month_num`` 1 to 12."""
    return df.withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))


def actuals_by_period(
    expenses: DataFrame,
    keys: Sequence[Column | str] = ("area_id",),
    grain: str = "quarter",
    **measures: Column,
) -> DataFrame:
    """Aggregate ``total_actual`` and any extra ``measures`` by key and period, excluding undated expenses."""
    dated = with_period(
        require_present(expenses, ["expense_date"]),
        date_col="expense_date",
        grain=grain,
    )
    return _aggregate_measures(
        dated,
        [*keys, PERIOD_COLUMNS[grain]],
        {"total_actual": total("amount"), **measures},
    )


def budget_by_period(
    budget: DataFrame,
    keys: Sequence[Column | str] = ("area_id",),
    grain: str = "quarter",
    **measures: Column,
) -> DataFrame:
    """Aggregate ``total_budget`` and any extra ``measures`` by key and period, ignoring currency."""
    df = with_period(budget, month_col="month_num", grain=grain)
    return _aggregate_measures(
        df,
        [*keys, PERIOD_COLUMNS[grain]],
        {"total_budget": total("budget_amount"), **measures},
    )


def join_budget_variance(actuals: DataFrame, budget: DataFrame) -> DataFrame:
    """Inner join actuals to the budget on area and quarter, adding ``total_budget`` and ``variance``."""
    matched = actuals.join(budget_by_period(budget), AREA_QUARTER)
    return matched.withColumn("variance", difference("total_actual", "total_budget"))


def preaggregate_by_quarter(expenses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate the ledger to one row per key and quarter, dated on the quarter's first day.

    Quarterly totals over these keys are preserved, so several reports can share one ledger scan.
    """
    quarter_start = F.trunc("expense_date", "quarter").alias("expense_date")
    return expenses.groupBy(*keys, quarter_start).agg(total("amount").alias("amount"))


def _aggregate_measures(
    df: DataFrame, keys: Sequence[Column | str], measures: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
