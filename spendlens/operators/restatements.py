"""Restate quarterly variance to account for unmatched rows, duplicates, recovered dates and pending approvals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import to_short_date
from spendlens.functions.labels import AWAITING_APPROVAL
from spendlens.functions.money import difference, total, sum_or_zero
from spendlens.operators.cleaning import type_values
from spendlens.operators.duplicates import content_counts
from spendlens.operators.integrity import catalog_ids
from spendlens.operators.periods import (
    actuals_by_period,
    join_budget_variance,
    budget_by_period,
)
from spendlens.plans.shapes import union_with_labels, with_pushdown_barrier
from spendlens.schemas import AREA_QUARTER

_VARIANCE_COLUMNS = (*AREA_QUARTER, "total_actual", "total_budget", "variance")


def variance_with_unmatched(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute variance for every area-quarter with spending or a budget, matched or not. Null area ids form one group."""
    sides = {
        "spend_only": actuals_by_period(expenses),
        "budget_only": budget_by_period(
            budget.filter(F.col("month_num").between(1, 12))
        ),
    }
    return (
        union_with_labels(sides, "side")
        .groupBy(AREA_QUARTER)
        .agg(
            sum_or_zero("total_actual").alias("total_actual"),
            sum_or_zero("total_budget").alias("total_budget"),
            F.when(F.count("*") == len(sides), "both")
            .otherwise(F.max("side"))
            .alias("coverage"),
        )
        .withColumn("variance", difference("total_actual", "total_budget"))
        .join(catalog_ids(areas), "area_id", "left")
        .select(
            *_VARIANCE_COLUMNS,
            "coverage",
            F.isnotnull("catalog_rows").alias("in_catalog")
        )
    )


def variance_without_duplicates(raw: DataFrame, budget: DataFrame) -> DataFrame:
    """Compare each area-quarter's variance before and after deduplicating expenses."""
    row_count = F.col("row_count")
    actuals = actuals_by_period(
        type_values(content_counts(raw)),
        total_actual=total(F.col("amount") * row_count),
        surplus_rows=F.sum(row_count - 1),
        surplus_amount=sum_or_zero(F.col("amount") * (row_count - 1)),
    )
    budget_status_changed = (F.col("variance") > 0) != (F.col("adjusted_variance") > 0)
    return (
        join_budget_variance(actuals, budget)
        .select(*_VARIANCE_COLUMNS, "surplus_rows", "surplus_amount")
        .withColumn("adjusted_variance", difference("variance", "surplus_amount"))
        .withColumn("verdict_changes", F.coalesce(budget_status_changed, F.lit(False)))
    )


def variance_with_recovered_dates(expenses: DataFrame, budget: DataFrame) -> DataFrame:
    """Compute variance including expenses with two-digit years, which cleaning leaves undated."""
    is_recovered = F.col("recovered")
    coalesced_date = F.coalesce("expense_date", to_short_date(F.col("date_raw")))
    with_recovered_dates = with_pushdown_barrier(
        expenses.withColumn("recovered", F.isnull("expense_date")),
        "expense_date",
        coalesced_date,
    )
    actuals = actuals_by_period(
        with_recovered_dates,
        recovered_rows=F.count_if(is_recovered),
        recovered_amount=sum_or_zero(F.when(is_recovered, F.col("amount"))),
    )
    return join_budget_variance(actuals, budget).select(
        *_VARIANCE_COLUMNS, "recovered_rows", "recovered_amount"
    )


def pending_approval_exposure(expenses: DataFrame, budget: DataFrame) -> DataFrame:
    """Sum spending pending approval per area-quarter, flagging where approving it would push the area over budget."""
    is_pending = F.col("approver") == AWAITING_APPROVAL
    measures = {
        "pending_rows": F.count_if(is_pending),
        "pending_amount": sum_or_zero(F.when(is_pending, F.col("amount"))),
        "approved_amount": sum_or_zero(F.when(~is_pending, F.col("amount"))),
    }
    remaining_budget = F.col("total_budget") - F.col("approved_amount")
    causes_overspend = (remaining_budget >= 0) & (
        F.col("pending_amount") > remaining_budget
    )
    return (
        actuals_by_period(expenses, **measures)
        .filter(F.col("pending_rows") > 0)
        .join(budget_by_period(budget), AREA_QUARTER, "left")
        .select(
            *AREA_QUARTER,
            *measures,
            "total_budget",
            F.coalesce(causes_overspend, F.lit(False)).alias("tips_over")
        )
    )
