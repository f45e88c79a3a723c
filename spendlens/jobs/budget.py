"""Apply manually entered patches to the budget table."""

from pyspark.sql import DataFrame

from spendlens.operators.budget import (
    get_earliest_patches,
    merge_revisions,
    find_missing_rows,
)
from spendlens.schemas import BUDGET
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import scratch_scope


def patch_budget(namespace: Namespace, patches: DataFrame) -> DataFrame:
    """Insert the earliest patch for each area and month missing from the budget. This is idempotent."""
    missing_rows = find_missing_rows(
        namespace.table(BUDGET.name), get_earliest_patches(patches), BUDGET.key
    )
    namespace.append(BUDGET.name, missing_rows)
    return namespace.table(BUDGET.name)


def upsert_budget_revisions(namespace: Namespace, patches: DataFrame) -> DataFrame:
    """Upsert the latest patch for each area and month, replacing all existing rows for that key.

    Readers see the previous budget until the write completes.
    """
    with scratch_scope():
        return namespace.replace(
            BUDGET.name, merge_revisions(namespace.table(BUDGET.name), patches)
        )
