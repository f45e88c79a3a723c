"""Variance analysis job: patch the budget, write the spending reports and reconcile their totals."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import total
from spendlens.jobs.budget import patch_budget
from spendlens.operators import reports, variance
from spendlens.operators.budget import budget_completeness
from spendlens.operators.integrity import areas_without_spend
from spendlens.operators.periods import preaggregate_by_quarter
from spendlens.operators.reconciliation import reconcile_totals
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.shapes import union_with_labels
from spendlens.schemas import BUDGET, TOTAL
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import materialize, scratch_scope

REPORTS = ("quarterly_variance", "top_overspend", "company_variance", "spend_by_type")
RECONCILIATION = "reconciliation"

log = logging.getLogger(__name__)


def run_variance_analysis(
    namespace: Namespace, expenses: DataFrame, areas: DataFrame, patches: DataFrame
) -> None:
    """Patch the namespace's budget and overwrite the report tables. All reports share a single ledger scan."""
    with scratch_scope():
        spending, budget = run_concurrently(
            namespace.spark,
            lambda: materialize(
                preaggregate_by_quarter(expenses, ["area_id", "expense_type"])
            ),
            lambda: _repair_budget(namespace, areas, patches),
        )

        def store_quarterly_reports() -> None:
            quarterly = namespace.replace(
                "quarterly_variance",
                variance.quarterly_variance(spending, budget, areas),
            )
            run_concurrently(
                namespace.spark,
                lambda: namespace.replace(
                    "top_overspend", reports.top_overspend(quarterly)
                ),
                lambda: store_reconciliation(namespace, spending, quarterly),
            )

        other_reports = {
            "company_variance": variance.company_variance(spending, budget),
            "spend_by_type": variance.spend_by_type(spending, areas),
            "areas_without_spend": areas_without_spend(areas, spending),
        }
        run_concurrently(
            namespace.spark,
            store_quarterly_reports,
            lambda: namespace.replace_all(other_reports),
        )


def store_reconciliation(
    namespace: Namespace, expenses: DataFrame, report: DataFrame
) -> None:
    """Store the control totals, and warn if the report's spending differs from the ledger's."""
    totals = namespace.replace(
        RECONCILIATION, reconcile_totals(expenses, report)
    ).first()
    if totals.difference:
        log.warning(
            "the ledger has %s of dated spending but the report %s",
            totals.direct_total,
            totals.reported_total,
        )


def report_summary(namespace: Namespace) -> DataFrame:
    """Return each stored report's row count and totals. ``total_budget`` is null for reports without a budget."""

    def summarize(report: DataFrame) -> DataFrame:
        budget = (
            total("total_budget")
            if "total_budget" in report.columns
            else F.lit(None).cast(TOTAL)
        )
        return report.agg(
            F.count("*").alias("row_count"),
            total("total_actual").alias("total_actual"),
            budget.alias("total_budget"),
        )

    return union_with_labels(
        {name: summarize(namespace.table(name)) for name in REPORTS}, "report_name"
    )


def _repair_budget(
    namespace: Namespace, areas: DataFrame, patches: DataFrame
) -> DataFrame:
    counts = namespace.replace(
        "budget_completeness", budget_completeness(namespace.table(BUDGET.name), areas)
    ).first()
    if counts.total_rows != counts.expected_rows:
        log.warning(
            "before patching the budget has %d rows, not %d",
            counts.total_rows,
            counts.expected_rows,
        )
    return patch_budget(namespace, patches)
