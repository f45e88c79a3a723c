"""Release a cleaned ledger only if it passes every data quality check; otherwise keep the last valid version.

For a released table ``t``, ``t_checks`` holds the check results of every submission and ``t_failures``
holds the rows that failed validation.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.duplicates import duplicate_keys
from spendlens.operators.profiling import clean_profile
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import nested_literal, create_single_row
from spendlens.schemas import CLEAN_COLUMNS
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import scratch_scope

RELEASED = "released_expenses"
CRITICAL_COLUMNS = ("amount", "expense_date", "cost_center", "expense_type")

log = logging.getLogger(__name__)


def release_ledger(
    namespace: Namespace, ledger_df: DataFrame, candidate: str, table: str = RELEASED
) -> dict[str, int]:
    """Submit a cleaned ledger under the name ``candidate``, and return its failed checks with their row counts.

    Uses write-audit-publish: the rows are staged where readers cannot see them, the staged files are
    validated, and those same files are committed if every check passes.
    """
    staged_version = namespace.stage(table, ledger_df)
    submission_columns = {
        "submission": F.lit(staged_version.number),
        "candidate": F.lit(candidate),
    }
    failure_counts = _count_check_failures(staged_version.rows)
    failed_checks = {check: count for check, count in failure_counts.items() if count}
    if failed_checks:
        with scratch_scope():
            invalid_df = _find_invalid_rows(
                staged_version.rows, find_repeats="repeated_uid" in failed_checks
            )
            namespace.append(
                f"{table}_failures", invalid_df.withColumns(submission_columns)
            )
        log.warning("%s was not released: %s", candidate, failed_checks)
    else:
        namespace.commit(table, staged_version)

    released_count = namespace.table(table).count() if namespace.has_table(table) else 0
    results_df = create_single_row(namespace.spark, **submission_columns).select(
        "*",
        F.explode(nested_literal(failure_counts, "map<string, bigint>")).alias(
            "check_name", "failed_rows"
        ),
        F.lit(not failed_checks).alias("released"),
        F.lit(released_count).cast("long").alias("released_rows"),
    )
    namespace.append(f"{table}_checks", results_df)
    return failed_checks


def get_check_history(namespace: Namespace, table: str = RELEASED) -> DataFrame:
    """Return the check results of every submission, with the released table's row count after each one."""
    return namespace.table(f"{table}_checks")


def _count_check_failures(ledger_df: DataFrame) -> dict[str, int]:
    profile = clean_profile(ledger_df).first()
    return {
        **{f"null_{name}": profile[f"nulls_{name}"] for name in CRITICAL_COLUMNS},
        "negative_amount": profile.negative_count,
        "repeated_uid": profile.total_rows - profile.distinct_keys,
    }


def _find_invalid_rows(ledger_df: DataFrame, find_repeats: bool) -> DataFrame:
    """Return invalid rows with their ``failed_checks``. The duplicate ID shuffle runs only if ``find_repeats`` is set."""
    df = ledger_df.select("expense_uid", *CLEAN_COLUMNS)
    fail_conditions: dict[str, Column] = {
        f"null_{name}": F.isnull(name) for name in CRITICAL_COLUMNS
    }
    fail_conditions["negative_amount"] = F.col("amount") < 0
    if find_repeats:
        df = join_lookup(df, duplicate_keys(df, ["expense_uid"]), ["expense_uid"])
        fail_conditions["repeated_uid"] = F.isnotnull("row_count") | F.isnull(
            "expense_uid"
        )
    failed_checks = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in fail_conditions.items()]
        )
    )
    return (
        df.filter(F.greatest(*fail_conditions.values()))
        .withColumn("failed_checks", failed_checks)
        .drop("row_count")
    )
