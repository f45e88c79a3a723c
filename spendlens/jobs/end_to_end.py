"""Restartable end-to-end pipeline from a staging folder to the published variance reports."""

from pyspark.sql import DataFrame

from spendlens.jobs.analysis import RECONCILIATION, store_reconciliation
from spendlens.jobs.audit import COLUMN_PROFILE, profile_raw_tables
from spendlens.jobs.clean import LEDGER, clean_new_files
from spendlens.jobs.load import FileLoader, load_staged_files
from spendlens.jobs.publish import MONTHLY_VIEW, QUARTERLY_VIEW, publish_report
from spendlens.plans.concurrency import run_concurrently
from spendlens.schemas import AREAS, BUDGET, EXPENSES_RAW
from spendlens.sources.namespace import Namespace


def files_to_variance(namespace: Namespace, staging_dir: str) -> DataFrame:
    """Load, profile, clean, publish and reconcile the data, and return the quarterly view.

    The job is safe to rerun after an interruption or when more files arrive. Only new files are loaded
    and cleaned, and the profile and control totals are recomputed only if their source tables changed.
    """
    load_staged_files(namespace, staging_dir)
    specs = (EXPENSES_RAW, BUDGET, AREAS)
    loaded_files_df = namespace.table(FileLoader(namespace, EXPENSES_RAW).files_table)

    def profile() -> None:
        profile_raw_tables(
            namespace,
            *[namespace.table(spec.name).select(spec.columns) for spec in specs]
        )

    def reconcile() -> None:
        store_reconciliation(
            namespace, namespace.table(LEDGER), namespace.table(QUARTERLY_VIEW)
        )

    run_concurrently(
        namespace.spark,
        lambda: namespace.run_if_changed(
            COLUMN_PROFILE, [spec.name for spec in specs], profile
        ),
        lambda: clean_new_files(namespace, EXPENSES_RAW.name, loaded_files_df),
    )
    for view in (QUARTERLY_VIEW, MONTHLY_VIEW):
        publish_report(namespace, view)
    namespace.run_if_changed(
        RECONCILIATION, [LEDGER, BUDGET.name, AREAS.name], reconcile
    )
    return namespace.table(QUARTERLY_VIEW)
