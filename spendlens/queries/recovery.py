"""Recovery scenarios that interrupt a job or replay its input, then return the final tables.

They use real data and a real file system to show that restarts and replays cause no data loss or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import total
from spendlens.jobs import archive, budget, clean, deliveries
from spendlens.jobs.load import FileLoader
from spendlens.operators.cleaning import clean_expenses
from spendlens.operators.profiling import null_counts
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.shapes import union_with_labels
from spendlens.queries.data import QueryInputs
from spendlens.schemas import BUDGET, EXPENSES_RAW
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import new_scratch_folder
from spendlens.sources.staging import find_uploads


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before its last written file is marked as loaded, rerun it twice, and report on each file."""
    namespace = Namespace.fresh(spark, "load")
    uploads = find_uploads(spark, data_dir, EXPENSES_RAW)
    interrupted_loader = FileLoader(namespace, EXPENSES_RAW)
    pending = interrupted_loader.pending_files(uploads)
    last_file_names = [
        row.file_name for row in pending.frame.orderBy(F.desc("file_name")).take(2)
    ]
    if last_file_names:
        uncommitted_file = last_file_names[-1]
        started_files = pending.narrowed(
            lambda files: files.filter(F.col("file_name") <= uncommitted_file)
        )
        interrupted_loader.store_lines(uploads.lines(started_files), started_files)
        interrupted_loader.record_files(
            started_files.frame.filter(F.col("file_name") != uncommitted_file)
        )

    restarted_loader = FileLoader(namespace.reopened(), EXPENSES_RAW)
    restarted_loader.load(uploads)
    restarted_loader.load(uploads)
    return restarted_loader.file_report()


def backup_and_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the ledger rebuild just before the table swap, rerun it, and summarize the backup and the result."""
    namespace = Namespace.fresh(spark, "clean")
    namespace.replace(clean.LEDGER, QueryInputs(spark, data_dir).expenses_raw)
    run_concurrently(
        spark,
        lambda: namespace.snapshot(clean.LEDGER, clean.BACKUP),
        lambda: clean.stage_rebuilt_ledger(namespace),
    )

    reopened_namespace = namespace.reopened()
    current = clean.rebuild_ledger(reopened_namespace, diagnose=False)
    backup = reopened_namespace.snapshot(clean.LEDGER, clean.BACKUP)
    return union_with_labels(
        {"backup": _summarize_ledger(backup), "current": _summarize_ledger(current)},
        "table_role",
    )


def patch_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing area-months from the patches into a stored copy of the budget, twice to show idempotency."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "budget")
    namespace.replace(BUDGET.name, inputs.budget)
    budget.patch_budget(namespace, inputs.budget_patches)
    return budget.patch_budget(namespace, inputs.budget_patches)


def write_ledger_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by quarter and month, overwrite its first month, and return monthly totals."""
    folder = new_scratch_folder(spark, "ledger")
    reportable_dir = (folder / "reportable").uri
    ledger = archive.write_by_period(
        QueryInputs(spark, data_dir).expenses,
        reportable_dir,
        (folder / "set_aside").uri,
    )
    if first_month := ledger.agg(F.min("month_num")).first()[0]:
        month_rows = ledger.filter(F.col("month_num") == first_month)
        ledger = archive.rewrite_month(month_rows, reportable_dir, first_month)
    return ledger.groupBy(*archive.PERIOD).agg(
        F.count("*").alias("row_count"), total("amount").alias("total_actual")
    )


def append_expense_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the cleaned ledger in two batches, replay the second, and return the new rows."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "ledger")
    deliveries.init_ledger(namespace, clean_expenses(inputs.expenses_raw))
    for batch in _batches_with_replay(inputs.expense_feed):
        deliveries.append_deliveries(namespace, batch)
    deliveries.verify_ledger_ids(namespace)
    return clean.get_appended_deliveries(namespace)


def refresh_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into stored quarterly totals in two batches, replay the second, and show what changed."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "totals")
    deliveries.init_period_totals(namespace, inputs.expenses)
    for batch in _batches_with_replay(inputs.expense_feed):
        deliveries.merge_period_totals(namespace, batch)
    return deliveries.period_totals(namespace)


def _batches_with_replay(feed: DataFrame) -> list[DataFrame]:
    sent_micros = F.unix_micros("sent_at")
    in_first_batch = sent_micros <= F.lit(
        feed.agg(F.percentile_approx(sent_micros, 0.5, 100)).first()[0]
    )
    return [
        feed.filter(in_first_batch),
        feed.filter(~in_first_batch),
        feed.filter(~in_first_batch),
    ]


def _summarize_ledger(ledger: DataFrame) -> DataFrame:
    counts = null_counts(ledger, ["cost_center", "expense_type", "approver"])
    return counts.select(
        F.col("total_rows").alias("row_count"),
        F.lit(len(ledger.columns)).alias("column_count"),
        *counts.columns[1:],
    )
