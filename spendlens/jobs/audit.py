"""Audit the raw tables before cleaning, and store the results in the same namespace."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from spendlens.operators import profiling
from spendlens.operators.checklist import CHECKS, audit_checklist
from spendlens.operators.cleaning import parse_money, parse_short_dates
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.shapes import union_with_labels
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import scratch_scope

COLUMN_PROFILE = "column_profile"
CHECKLIST = "audit_checklist"


class AuditError(RuntimeError):
    """Raised when the tables fail audit checks that were not waived."""


def profile_raw_tables(
    namespace: Namespace, expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Store the column, amount, date and budget profiles. Returns the stored column profile."""
    tables = {"expenses_raw": expenses, "budget": budget, "areas": areas}
    col_profiles = {
        name: profiling.column_profile(df, profiling.CATEGORY_COLUMNS[name])
        for name, df in tables.items()
    }
    short_dates = parse_short_dates(expenses)
    profiles = {
        COLUMN_PROFILE: union_with_labels(col_profiles, "table_name"),
        "quarter_histogram": profiling.quarter_histogram(short_dates),
        "date_coverage": profiling.date_coverage(short_dates),
        "monthly_budget_coverage": profiling.monthly_budget_coverage(budget),
    }
    with scratch_scope():
        run_concurrently(
            namespace.spark,
            lambda: namespace.replace_all(profiles),
            lambda: namespace.replace(
                "numeric_summary", profiling.numeric_summary(parse_money(expenses))
            ),
        )
    return namespace.table(COLUMN_PROFILE)


def enforce_checklist(
    namespace: Namespace,
    expenses: DataFrame,
    budget: DataFrame,
    areas: DataFrame,
    waived: Collection[str] = (),
) -> DataFrame:
    """Store the checklist results, and raise ``AuditError`` if any check not in ``waived`` fails.

    Schedule this upstream of the publishing jobs to block reports built on bad data.
    """
    checklist = namespace.replace(CHECKLIST, audit_checklist(expenses, budget, areas))
    failed_checks = [
        check
        for check in checklist.collect()
        if not check.passed and check.check_name not in waived
    ]
    if failed_checks:
        raise AuditError(
            "\n".join(
                f"{name}: {failures} x {CHECKS[name]}"
                for name, failures, _ in failed_checks
            )
        )
    return checklist
