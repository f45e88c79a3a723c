"""Overspend analysis by division, vendor, month and day.

Every window here either runs over aggregates bounded by the calendar (12 months, 366 days) or
selects the top k rows per group, a limit that Spark applies before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import difference, null_to_zero, total, sum_or_zero
from spendlens.operators.periods import (
    actuals_by_period,
    join_budget_variance,
    budget_by_period,
    filter_by_year,
    require_present,
    explode_months,
)
from spendlens.plans.shapes import union_by_name, union_with_labels
from spendlens.schemas import AREA_MONTH, AREA_QUARTER, BUDGET_YEAR, TOTAL
from spendlens.sources.scratch import materialize


def division_variance_rollup(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Roll up variance by division and quarter, by division and overall. Each area counts once, under ``min(division)``."""
    divisions = areas.groupBy("area_id").agg(F.min("division").alias("division"))
    grain = (
        F.when(F.grouping("division") == 1, "total")
        .when(F.grouping("quarter") == 1, "division")
        .otherwise("division_quarter")
    )
    return (
        join_budget_variance(actuals_by_period(expenses), budget)
        .join(divisions, "area_id")
        .rollup("division", "quarter")
        .agg(
            grain.alias("grain"),
            sum_or_zero("total_actual").alias("total_actual"),
            sum_or_zero("total_budget").alias("total_budget"),
            F.count_if(
                null_to_zero("total_actual") > null_to_zero("total_budget")
            ).alias("overspent_count"),
        )
        .withColumn("variance", difference("total_actual", "total_budget"))
        .select(
            "grain",
            "division",
            "quarter",
            "total_actual",
            "total_budget",
            "variance",
            "overspent_count",
        )
    )


def overspend_drivers(expenses: DataFrame, budget: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` vendors by spend in each overspent area-quarter."""
    by_vendor = actuals_by_period(
        require_present(expenses, ["area_id", "amount"]), ["area_id", "vendor"]
    )
    vendor_totals = materialize(
        by_vendor.withColumnRenamed("total_actual", "vendor_total")
    )
    actuals = vendor_totals.groupBy(AREA_QUARTER).agg(
        total("vendor_total").alias("total_actual")
    )
    overspent = join_budget_variance(actuals, budget).filter(F.col("variance") > 0)
    rank_window = Window.partitionBy(AREA_QUARTER).orderBy(
        F.desc("vendor_total"), F.asc_nulls_last("vendor")
    )
    return (
        vendor_totals.withColumn("vendor_rank", F.row_number().over(rank_window))
        .filter(F.col("vendor_rank") <= k)
        .join(overspent, AREA_QUARTER)
        .select(*AREA_QUARTER, "vendor_rank", "vendor", "vendor_total", "variance")
    )


def variance_movement(expenses: DataFrame, budget: DataFrame) -> DataFrame:
    """Split each area's quarter-over-quarter variance ``change`` into expense type and budget contributions.

    Higher spending increases the variance and a higher budget reduces it; missing amounts count as zero.
    The contributions sum to the area-quarter's total change. Zero changes are omitted.
    """
    actuals = actuals_by_period(
        require_present(expenses, ["area_id"]), ["area_id", "expense_type"]
    )
    quarterly_budget = budget_by_period(require_present(budget, ["area_id"]))
    contributions = {
        "spending": actuals.select(
            *AREA_QUARTER, "expense_type", F.col("total_actual").alias("part")
        ),
        "budget": quarterly_budget.select(
            *AREA_QUARTER, (-F.col("total_budget")).alias("part")
        ),
    }
    # Add each contribution to its own quarter and subtract it from the next, even if the next has no matching row.
    quarter_deltas = F.expr(
        "stack(2, quarter, part, quarter + 1, -part) AS (quarter, change)"
    )
    return (
        union_with_labels(contributions, "cause")
        .select("area_id", "cause", "expense_type", quarter_deltas)
        .filter(F.col("quarter").between(2, 4))
        .groupBy(*AREA_QUARTER, "cause", "expense_type")
        .agg(total("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def monthly_budget_vs_actual(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR
) -> DataFrame:
    """Return ``month_actual`` and ``month_budget`` for all 12 months of each budgeted area, filling gaps with 0."""
    budget = require_present(budget, ["area_id"])
    monthly_budget = (
        union_by_name(
            explode_months(budget.select("area_id").distinct()),
            budget.filter(F.col("month_num").between(1, 12)),
        )
        .groupBy(AREA_MONTH)
        .agg(sum_or_zero("budget_amount").alias("month_budget"))
    )
    actuals = actuals_by_period(filter_by_year(expenses, year), grain="month")
    return monthly_budget.join(actuals, AREA_MONTH, "left").select(
        *AREA_MONTH, null_to_zero("total_actual").alias("month_actual"), "month_budget"
    )


def year_to_date_variance(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR
) -> DataFrame:
    """Return ``monthly_budget_vs_actual`` with year-to-date actuals, budget and variance."""
    ytd_window = Window.partitionBy("area_id").orderBy("month_num")
    return (
        monthly_budget_vs_actual(expenses, budget, year)
        .withColumns(
            {
                f"ytd_{measure}": F.sum(f"month_{measure}").over(ytd_window).cast(TOTAL)
                for measure in ("actual", "budget")
            }
        )
        .withColumn("ytd_variance", difference("ytd_actual", "ytd_budget"))
    )


def overspend_streaks(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR, min_months: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which an area exceeded its budget."""
    # Gaps and islands: month number minus row number is constant across consecutive overspent months.
    streak_id = F.col("month_num") - F.row_number().over(
        Window.partitionBy("area_id").orderBy("month_num")
    )
    return (
        monthly_budget_vs_actual(expenses, budget, year)
        .filter(F.col("month_actual") > F.col("month_budget"))
        .withColumn("streak", streak_id)
        .groupBy("area_id", "streak")
        .agg(
            F.min("month_num").alias("first_month"),
            F.max("month_num").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            total(difference("month_actual", "month_budget")).alias("total_variance"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("streak")
    )


def budget_exhaustion_date(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR
) -> DataFrame:
    """Find the first date each area's end-of-day running total exceeded its annual budget, regardless of later credits."""
    annual_budget = (
        require_present(budget, ["area_id"])
        .groupBy("area_id")
        .agg(total("budget_amount").alias("annual_budget"))
        .filter(F.col("annual_budget") > 0)
    )
    daily_actuals = (
        filter_by_year(expenses, year)
        .groupBy("area_id", "expense_date")
        .agg(total("amount").alias("amount"))
    )
    running_total = (
        F.sum("amount")
        .over(Window.partitionBy("area_id").orderBy("expense_date"))
        .cast(TOTAL)
    )
    date_and_total = F.struct(
        F.col("expense_date").alias("exhausted_on"), "spent_by_then"
    )
    return (
        annual_budget.join(
            daily_actuals.withColumn("spent_by_then", running_total), "area_id", "left"
        )
        .groupBy("area_id", "annual_budget")
        .agg(
            sum_or_zero("amount").alias("annual_actual"),
            F.min(
                F.when(F.col("spent_by_then") > F.col("annual_budget"), date_and_total)
            ).alias("first_day_over"),
        )
        .select("area_id", "annual_budget", "annual_actual", "first_day_over.*")
    )
