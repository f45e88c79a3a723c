"""Queries for budget lookups, completeness and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs import budget as budget_jobs
from spendlens.operators import budget, periods
from spendlens.queries.data import QueryInputs
from spendlens.schemas import BUDGET
from spendlens.sources.namespace import Namespace


def lookup_budget_month(
    spark: SparkSession, data_dir: str, area_id: str = "A04", month_num: int = 8
) -> DataFrame:
    """Return the budget rows for one area and month, or no rows if the month is missing."""
    return budget.filter_by_values(
        QueryInputs(spark, data_dir).budget, area_id=area_id, month_num=month_num
    )


def budget_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the budget by area and quarter, with a count of the months present."""
    return periods.budget_by_period(
        QueryInputs(spark, data_dir).budget,
        months_present=F.count_distinct("month_num"),
    )


def budget_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the budget row count with the expected twelve months per catalog area and report the annual total."""
    inputs = QueryInputs(spark, data_dir)
    return budget.budget_completeness(inputs.budget, inputs.areas)


def budget_grid_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area-months whose budget is missing, duplicated or has a null amount, with the affected spend."""
    inputs = QueryInputs(spark, data_dir)
    return budget.budget_grid_faults(inputs.expenses, inputs.budget, inputs.areas)


def mixed_currency_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area-quarters whose budget total mixes currencies."""
    return budget.mixed_currency_budgets(QueryInputs(spark, data_dir).budget)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget with missing rows added from the patches. This is a dry run; nothing is written."""
    inputs = QueryInputs(spark, data_dir)
    return budget.append_rows(
        inputs.budget, budget.get_earliest_patches(inputs.budget_patches), BUDGET.key
    )


def upsert_budget_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patches into a stored copy of the budget, keeping the latest entry per area-month."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "budget")
    namespace.replace(BUDGET.name, inputs.budget)
    return budget_jobs.upsert_budget_revisions(namespace, inputs.budget_patches)


def budget_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each monthly budget with its effective period."""
    inputs = QueryInputs(spark, data_dir)
    history = budget.revision_history(inputs.budget, inputs.budget_patches)
    return Namespace.fresh(spark, "budget").replace("budget_history", history)


def budget_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered expense to the monthly budget in effect when it was sent (an as-of join)."""
    inputs = QueryInputs(spark, data_dir)
    return budget.budget_as_of_delivery(
        inputs.expense_feed, inputs.budget, inputs.budget_patches
    )
