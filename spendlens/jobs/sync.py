"""Sync a cleaned ledger with staged expense files as they are added, modified or deleted.

``FILES`` tracks every file ever seen and the version of its content in the ledger. A run first marks
changed files as pending, then replaces their rows, and finally records their new versions. After an
interruption, the next run therefore reprocesses the same files regardless of any partial writes.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.jobs.clean import file_order
from spendlens.operators.cleaning import clean_values
from spendlens.operators.uploads import file_versions
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import number_rows
from spendlens.plans.shapes import create_single_row, union_by_name
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.csv_files import accepted_rows, validate_lines, rejected_lines
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import (
    Measured,
    cached,
    materialize_with_stats,
    scratch_scope,
)
from spendlens.sources.staging import find_uploads

SYNCED = "synced_expenses"
REJECTS = f"{SYNCED}_rejects"
FILES = f"{SYNCED}_files"
RUNS = f"{SYNCED}_runs"

# A deleted file is kept as a tombstone with a null version, because ``last_uid`` must outlive its rows.
_FILES_SCHEMA = "file_name string, version string, run_no int, last_uid bigint"
_RUNS_SCHEMA = "run_no int, changed_files bigint, finished_at timestamp"
_PENDING_VERSION = "unsettled"

log = logging.getLogger(__name__)


def sync_staged_files(namespace: Namespace, staging_dir: str) -> DataFrame:
    """Run ``sync_lines`` on the expense files currently in the staging folder."""
    with scratch_scope():
        return sync_lines(
            namespace, find_uploads(namespace.spark, staging_dir, EXPENSES_RAW).lines()
        )


def sync_lines(namespace: Namespace, lines_df: DataFrame) -> DataFrame:
    """Update ``SYNCED`` and ``REJECTS`` to reflect exactly the given staged lines, and return ``SYNCED``.

    All lines are read to compute file versions, but only new or changed files are parsed and cleaned.
    Their rows get IDs above the highest ever assigned; rows from other files never change.
    """
    namespace.create(FILES, StructType.fromDDL(_FILES_SCHEMA))
    namespace.create(RUNS, StructType.fromDDL(_RUNS_SCHEMA))
    tracked_df = namespace.table(FILES)
    last_run, last_uid = (
        union_by_name(tracked_df, namespace.table(RUNS))
        .agg(F.max("run_no"), F.max("last_uid"))
        .first()
    )
    run_no = (last_run or 0) + 1

    with scratch_scope():
        staged_df = file_versions(lines_df).withColumnRenamed("version", "staged")
        changed_files = materialize_with_stats(
            tracked_df.join(staged_df, "file_name", "full").filter(
                "version IS DISTINCT FROM staged"
            )
        )
        if (
            changed_files.row_count
            or not namespace.has_table(SYNCED)
            or not namespace.has_table(REJECTS)
        ):
            _sync_changed_files(
                namespace, lines_df, changed_files, run_no, last_uid or 0
            )
    run_columns = {
        "run_no": F.lit(run_no),
        "changed_files": F.lit(changed_files.row_count),
        "finished_at": F.current_timestamp(),
    }
    namespace.append(RUNS, create_single_row(namespace.spark, **run_columns))
    log.info("run %d exchanged the rows of %d files", run_no, changed_files.row_count)
    return namespace.table(SYNCED)


def _sync_changed_files(
    namespace: Namespace,
    lines_df: DataFrame,
    changed_files: Measured,
    run_no: int,
    last_uid: int,
) -> None:
    unchanged_df = join_lookup(
        namespace.table(FILES), changed_files, ["file_name"], "left_anti"
    )
    namespace.replace(
        FILES,
        union_by_name(
            unchanged_df,
            changed_files.frame.withColumn("version", F.lit(_PENDING_VERSION)).drop(
                "staged"
            ),
        ),
    )

    with cached(
        validate_lines(
            join_lookup(lines_df, changed_files, ["file_name"], "left_semi"),
            EXPENSES_RAW,
        )
    ) as validated_df:
        cleaned_df = clean_values(
            accepted_rows(validated_df).withColumn("run_no", F.lit(run_no))
        )
        new_df = number_rows(
            cleaned_df, file_order(), "expense_uid", first=last_uid + 1
        )
        new_count, *_ = run_concurrently(
            namespace.spark,
            new_df.count,
            lambda: _replace_changed_rows(namespace, SYNCED, changed_files, new_df),
            lambda: _replace_changed_rows(
                namespace,
                REJECTS,
                changed_files,
                rejected_lines(validated_df, EXPENSES_RAW),
            ),
        )

    file_updates = {
        "version": F.col("staged"),
        "run_no": F.lit(run_no),
        "last_uid": F.lit(last_uid + new_count),
    }
    namespace.replace(
        FILES,
        union_by_name(
            unchanged_df, changed_files.frame.withColumns(file_updates).drop("staged")
        ),
    )


def _replace_changed_rows(
    namespace: Namespace, table: str, changed_files: Measured, new_df: DataFrame
) -> None:
    """Append the new rows, or rewrite the table if old rows must be removed, since Parquet has no row-level deletes."""
    namespace.create(table, new_df.schema)
    existing_df = namespace.table(table)
    tracked_files = changed_files.narrowed(lambda df: df.filter(F.isnotnull("version")))
    if (
        tracked_files.frame.isEmpty()
        or join_lookup(existing_df, tracked_files, ["file_name"], "left_semi").isEmpty()
    ):
        namespace.append(table, new_df)
    else:
        namespace.replace(
            table,
            union_by_name(
                join_lookup(existing_df, tracked_files, ["file_name"], "left_anti"),
                new_df,
            ),
        )
