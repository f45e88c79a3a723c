"""Star schema: spending and budget fact tables with area and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import total
from spendlens.operators.periods import budget_by_period, require_present, with_period
from spendlens.schemas import AREAS


def spending_fact(expenses: DataFrame) -> DataFrame:
    """Sum dated expenses by area ID, day and expense type, keeping unknown and null areas."""
    return (
        require_present(expenses, ["expense_date"])
        .groupBy("area_id", "expense_date", "expense_type")
        .agg(total("amount").alias("total_actual"))
    )


def budget_fact(budget: DataFrame) -> DataFrame:
    """Sum the budget by area ID and month. This is a separate fact table because budgets have no day or type grain."""
    return with_period(budget_by_period(budget, grain="month"), month_col="month_num")


def date_dimension(fact: DataFrame) -> DataFrame:
    """Return the fact table's distinct dates with their calendar year, quarter and month."""
    expense_date = F.col("expense_date")
    return (
        fact.select(expense_date)
        .distinct()
        .withColumns(
            {
                "year": F.year(expense_date),
                "quarter": F.quarter(expense_date),
                "month_num": F.month(expense_date),
            }
        )
    )


def area_dimension(areas: DataFrame) -> DataFrame:
    """Deduplicate the area catalog to prevent join fan-out, keeping the row with the fewest nulls per area."""
    area_struct = F.struct(*AREAS.columns)
    null_count = sum(F.isnull(name).cast("int") for name in AREAS.columns)
    return (
        areas.groupBy("area_id")
        .agg(
            F.min_by(area_struct, F.struct(null_count, area_struct)).alias("area"),
            F.count("*").alias("catalog_rows"),
        )
        .select("area.*", "catalog_rows")
    )
