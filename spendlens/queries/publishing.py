"""Queries that write reports, publish views and read them back by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs import analysis, release, star
from spendlens.jobs.budget import patch_budget
from spendlens.jobs.clean import LEDGER
from spendlens.jobs.publish import (
    MONTHLY_VIEW,
    QUARTERLY_VIEW,
    Dashboard,
    publish_report,
)
from spendlens.operators import reports
from spendlens.operators.cleaning import clean_expenses
from spendlens.plans.shapes import union_by_name, union_with_labels
from spendlens.queries.data import QueryInputs
from spendlens.schemas import AREAS, BUDGET
from spendlens.sources.namespace import Namespace


def publish_variance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarterly view, then patch the budget; the view reflects the new months without a refresh."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "finance")
    namespace.replace_all(
        {
            LEDGER: inputs.spread_expenses,
            BUDGET.name: inputs.budget,
            AREAS.name: inputs.areas,
        }
    )
    publish_report(namespace, QUARTERLY_VIEW)
    patch_budget(namespace, inputs.budget_patches)
    return namespace.table(QUARTERLY_VIEW)


def dashboard_quarter_slices(
    spark: SparkSession, data_dir: str, quarter: int | None = None
) -> DataFrame:
    """Return dashboard rows for a quarter (the first by default) from the published quarterly view."""
    dashboard = Dashboard(
        spark,
        _publish_to_namespace(spark, data_dir, QUARTERLY_VIEW).qualified(
            QUARTERLY_VIEW
        ),
    )
    return dashboard.rows(dashboard.default_quarter() if quarter is None else quarter)


def monthly_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly view: spend by area, month and type against the monthly budget."""
    return _publish_to_namespace(spark, data_dir, MONTHLY_VIEW).table(MONTHLY_VIEW)


def serve_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both published views by name from a separate session and summarize each period."""
    namespace = _publish_to_namespace(spark, data_dir, QUARTERLY_VIEW, MONTHLY_VIEW)
    reader = spark.newSession()
    dashboard = Dashboard(reader, namespace.qualified(QUARTERLY_VIEW))
    quarterly_rows = union_by_name(
        *[dashboard.rows(quarter) for quarter in dashboard.quarters() or [None]]
    )
    summaries = {
        "quarterly_variance": reports.period_summary(quarterly_rows, "quarter"),
        "monthly_variance": reports.period_summary(
            reader.table(namespace.qualified(MONTHLY_VIEW)), "month_num"
        ),
    }
    return union_with_labels(summaries, "view_name")


def release_cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release check results for rows with a date and a non-negative amount, then for the full ledger."""
    namespace = Namespace.fresh(spark, "release")
    ledger = namespace.replace(
        LEDGER, clean_expenses(QueryInputs(spark, data_dir).expenses_raw)
    )
    release.release_ledger(
        namespace,
        ledger.filter(F.isnotnull("expense_date") & (F.col("amount") >= 0)),
        "screened",
    )
    release.release_ledger(namespace, ledger, "whole")
    return release.get_check_history(namespace).drop("submission")


def preview_monthly_view(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the first rows of the monthly view, ordered by month and then furthest under budget first."""
    return reports.preview_rows(
        monthly_variance(spark, data_dir), rows, reports.MONTHLY_ORDER
    )


def run_variance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the budget, write the four spend reports, and return the row count and totals of each."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "analysis")
    namespace.replace(BUDGET.name, inputs.budget)
    analysis.run_variance_analysis(
        namespace, inputs.expenses, inputs.areas, inputs.budget_patches
    )
    return analysis.report_summary(namespace)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the spend fact table joined to the date dimension."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "star")
    star.build_star_schema(namespace, inputs.expenses, inputs.budget, inputs.areas)
    return star.spending_by_date(namespace)


def _publish_to_namespace(spark: SparkSession, data_dir: str, *views: str) -> Namespace:
    """Write base tables and publish the views in a new namespace. The ledger keeps only the columns the views read."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "finance")
    ledger = inputs.spread_expenses.select(
        "area_id", "expense_date", "expense_type", "amount"
    )
    namespace.replace_all(
        {LEDGER: ledger, BUDGET.name: inputs.budget, AREAS.name: inputs.areas}
    )
    for view in views:
        publish_report(namespace, view)
    return namespace
