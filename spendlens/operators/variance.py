"""Budget variance reports. Variance is actual minus budget, so a positive value means overspending.

The two published reports are written in SQL because catalog views require a SQL definition. The
DataFrame functions run the same queries, so views and ad hoc reports stay consistent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import difference, rounded_ratio_sql, total
from spendlens.operators.periods import actuals_by_period, budget_by_period

# Report labels: over, under and exactly on budget; yes and no.
OVER = "SOBRE"
UNDER = "BAJO"
ON_TARGET = "EN META"
YES, NO = "Sí", "No"

_VARIANCE_COLUMNS = f"""
    CAST(total_actual - total_budget AS DECIMAL(25, 2)) AS variance,
    CAST({rounded_ratio_sql("100 * (total_actual - total_budget)", "total_budget", 2)} AS DECIMAL(25, 2))
        AS pct_variance"""

# Adds area names and variance measures to {totals}, which holds actual and budget totals per area and quarter.
LABELLED_VARIANCE = f"""
SELECT area_name, division, quarter, total_actual, total_budget, {_VARIANCE_COLUMNS}
FROM {{totals}} JOIN {{areas}} USING (area_id)
"""

QUARTERLY_VARIANCE = """
WITH spent AS (
    SELECT area_id, quarter(expense_date) AS quarter, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_actual
    FROM {expenses}
    WHERE expense_date IS NOT NULL
    GROUP BY ALL
), approved AS (
    SELECT area_id, CAST(ceil(month_num / 3) AS INT) AS quarter,
        CAST(sum(budget_amount) AS DECIMAL(25, 2)) AS total_budget
    FROM {budget}
    GROUP BY ALL
), totals AS (
    SELECT * FROM spent JOIN approved USING (area_id, quarter)
)""" + LABELLED_VARIANCE.format(totals="totals", areas="{areas}")

# An expense counts once per duplicate catalog and budget row. Multiplying by the duplicate counts
# gives the same sums as a row-level join.
MONTHLY_VARIANCE = f"""
WITH spent AS (
    SELECT area_id, month(expense_date) AS month_num, expense_type, sum(amount) AS amount
    FROM {{expenses}}
    WHERE expense_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), approved AS (
    SELECT area_id, month_name, month_num, budget_amount, count(*) AS budget_rows FROM {{budget}} GROUP BY ALL
), named AS (
    SELECT area_id, area_name, division, count(*) AS catalog_rows FROM {{areas}} GROUP BY ALL
), totals AS (
    SELECT area_name, division, month_name, month_num, expense_type,
        CAST(sum(amount * (budget_rows * catalog_rows)) AS DECIMAL(25, 2)) AS total_actual,
        CAST(budget_amount AS DECIMAL(25, 2)) AS total_budget
    FROM approved JOIN named USING (area_id) JOIN spent USING (area_id, month_num)
    GROUP BY area_name, division, month_name, month_num, expense_type, budget_amount
)
SELECT *, {_VARIANCE_COLUMNS},
    CASE sign(total_actual - total_budget) WHEN 1 THEN '{OVER}' WHEN -1 THEN '{UNDER}' ELSE '{ON_TARGET}' END
        AS status
FROM totals
"""


def quarterly_variance(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute budget variance per catalog area and quarter, combining all years.

    Unbudgeted spending, budgets with no spending and unknown areas are dropped, and duplicate catalog
    rows produce duplicate output rows. ``reconciliation`` measures the resulting differences.
    """
    return _report(QUARTERLY_VARIANCE, expenses, budget, areas)


def monthly_variance(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute budget variance and status per area, month and expense type.

    Budgets are not split by type, so each type is compared with the full monthly budget. Do not sum
    ``total_budget`` or ``variance`` across types.
    """
    return _report(MONTHLY_VARIANCE, expenses, budget, areas)


def company_variance(expenses: DataFrame, budget: DataFrame) -> DataFrame:
    """Compute company-wide variance per quarter, including rows with no matching area."""
    totals = actuals_by_period(expenses, keys=[]).join(
        budget_by_period(budget, keys=[]), "quarter"
    )
    return totals.withColumns(
        {
            "variance": difference("total_actual", "total_budget"),
            "over_budget": F.when(
                F.col("total_actual") > F.col("total_budget"), YES
            ).otherwise(NO),
        }
    )


def spend_by_type(expenses: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum dated expenses by area name, quarter and expense type. Areas with the same name are combined."""
    area_names = areas.groupBy("area_id", "area_name").agg(
        F.count("*").alias("catalog_rows")
    )
    return (
        actuals_by_period(expenses, ["area_id", "expense_type"])
        .join(area_names, "area_id")
        .groupBy("area_name", "quarter", "expense_type")
        .agg(total(F.col("total_actual") * F.col("catalog_rows")).alias("total_actual"))
    )


def _report(
    query: str, expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    # Spark uncaches DataFrames passed to ``sql``, so add a no-op filter to give each one a different plan.
    tables = {"expenses": expenses, "budget": budget, "areas": areas}
    return expenses.sparkSession.sql(
        query, **{name: table.filter("true") for name, table in tables.items()}
    )
