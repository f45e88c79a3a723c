"""Load staged CSV files into typed tables exactly once, quarantining invalid lines instead of failing.

For a table ``t`` the namespace holds ``t`` (accepted rows), ``t_rejects`` (rejected lines) and
``t_files`` (fully loaded files). Every stored row includes its file name and line number, so a
restarted job can skip the lines that were already loaded.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.csv_fields import STANDARD_CSV, CsvFormat
from spendlens.operators.profiling import row_counts
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import union_by_name
from spendlens.schemas import LOADED_TABLES, STAGED_LINES, TableSpec
from spendlens.sources.csv_files import (
    LINE_KEY,
    accepted_rows,
    validate_lines,
    rejected_lines,
)
from spendlens.sources.folders import Folder
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import (
    Measured,
    cached,
    materialize_with_stats,
    scratch_scope,
)
from spendlens.sources.staging import CsvFolder, Uploads, find_uploads

QUARANTINE_VIEW = "quarantine"

log = logging.getLogger(__name__)


class FileLoader:
    """Loads uploaded files into one table. ``prepare`` optionally transforms accepted rows before they are written."""

    def __init__(
        self,
        namespace: Namespace,
        spec: TableSpec,
        table: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        csv_format: CsvFormat = STANDARD_CSV,
    ):
        self.namespace = namespace
        self.spec = spec
        self.prepare = prepare
        self.csv_format = csv_format
        self.table = table or spec.name
        self.rejects_table = f"{self.table}_rejects"
        self.files_table = f"{self.table}_files"

    def load(self, uploads: Uploads) -> int:
        """Load the files that are not yet recorded as loaded, and return their count."""
        with scratch_scope():
            files = self.pending_files(uploads)
            if files.row_count or not self.namespace.has_table(self.files_table):
                for batch in uploads.batches(files):
                    with scratch_scope():
                        self.store_lines(uploads.lines(batch), batch)
                    self.record_files(batch.frame)
        log.info("loaded %d files into %s", files.row_count, self.table)
        return files.row_count

    def create_tables(self) -> None:
        """Create the target and rejects tables if they do not exist, so they can be queried before any file arrives."""
        validated_df = validate_lines(
            self.namespace.spark.createDataFrame([], STAGED_LINES.schema), self.spec
        )
        self.namespace.create(
            self.table, self.prepare(accepted_rows(validated_df)).schema
        )
        self.namespace.create(
            self.rejects_table, rejected_lines(validated_df, self.spec).schema
        )

    def pending_files(self, uploads: Uploads) -> Measured:
        """Return the names of the staged files that are not yet recorded as loaded."""
        files_df = uploads.file_names()
        if self.namespace.has_table(self.files_table):
            files_df = files_df.join(
                self.namespace.table(self.files_table), "file_name", "left_anti"
            )
        return materialize_with_stats(files_df)

    def store_lines(self, lines_df: DataFrame, files_to_check: Measured | None) -> None:
        """Append each data line to either the target table or the rejects table.

        ``files_to_check`` lists the files that an interrupted run may have partially or fully written.
        """
        # Parsing dominates the cost, so cache the result and write both tables from one pass over the lines.
        with cached(
            validate_lines(lines_df, self.spec, self.csv_format)
        ) as validated_df:
            self._append_missing(
                self.table, self.prepare(accepted_rows(validated_df)), files_to_check
            )
            self._append_missing(
                self.rejects_table,
                rejected_lines(validated_df, self.spec),
                files_to_check,
            )

    def record_files(self, files_df: DataFrame) -> None:
        """Record files as loaded. Call this only after their lines have been written."""
        self.namespace.append(
            self.files_table,
            files_df.select("file_name", F.current_timestamp().alias("loaded_at")),
        )

    def file_report(self) -> DataFrame:
        """Return the loaded row count, rejected row count and first rejected line number for each loaded file."""
        combined_df = union_by_name(
            self.namespace.table(self.files_table).select("file_name"),
            self.namespace.table(self.table).select(
                "file_name", F.lit(True).alias("accepted")
            ),
            self.namespace.table(self.rejects_table).select(LINE_KEY),
        )
        return combined_df.groupBy("file_name").agg(
            F.count("accepted").alias("rows_loaded"),
            F.count("line_no").alias("rows_rejected"),
            F.min("line_no").alias("first_error_line"),
        )

    def _append_missing(
        self, table: str, df: DataFrame, files_to_check: Measured | None
    ) -> None:
        if files_to_check and self.namespace.has_table(table):
            df = filter_unloaded_rows(df, self.namespace.table(table), files_to_check)
        self.namespace.append(table, df)


def filter_unloaded_rows(df: DataFrame, table: DataFrame, files: Measured) -> DataFrame:
    """Drop the rows of ``df`` that an interrupted run already wrote to ``table`` from the given files."""
    loaded_keys_df = join_lookup(
        table.select(LINE_KEY), files, ["file_name"], "left_semi"
    )
    # There is usually no partial load, in which case skipping the anti join avoids a shuffle.
    return (
        df
        if loaded_keys_df.isEmpty()
        else df.join(loaded_keys_df, LINE_KEY, "left_anti")
    )


def load_folder(
    namespace: Namespace,
    folder: str,
    spec: TableSpec,
    csv_format: CsvFormat = STANDARD_CSV,
    table: str | None = None,
) -> DataFrame:
    """Load a folder's new CSV files using the given format, and return a report covering every entry in it.

    The report, also written to ``<table>_report``, gives each entry's loaded and rejected row counts
    and its ``status``: loaded, empty, or the reason it was skipped.
    """
    uploads = CsvFolder(Folder(namespace.spark, folder))
    loader = FileLoader(namespace, spec, table, csv_format=csv_format)
    listing_df = uploads.listing()
    loader.load(uploads)
    status = F.coalesce(
        "skip_reason", F.when(F.col("bytes") == 0, "empty"), F.lit("loaded")
    )
    report_df = listing_df.select("file_name", status.alias("status")).join(
        loader.file_report(), "file_name", "left"
    )
    return namespace.replace(
        f"{loader.table}_report",
        report_df.fillna({"rows_loaded": 0, "rows_rejected": 0}),
    )


def load_staged_files(
    namespace: Namespace, staging_dir: str, specs: Sequence[TableSpec] = LOADED_TABLES
) -> None:
    """Load new files from a staging folder and publish all rejected lines as one ``quarantine`` view."""
    spark = namespace.spark
    loaders = [FileLoader(namespace, spec) for spec in specs]
    run_concurrently(
        spark,
        *[
            partial(loader.load, find_uploads(spark, staging_dir, loader.spec))
            for loader in loaders
        ],
    )
    reject_queries = [
        f"SELECT * FROM {namespace.qualified(loader.rejects_table)}"
        for loader in loaders
    ]
    namespace.publish_view(QUARANTINE_VIEW, " UNION ALL ".join(reject_queries))


def load_summary(
    namespace: Namespace, specs: Sequence[TableSpec] = LOADED_TABLES
) -> DataFrame:
    """Return the loaded and quarantined row counts for each table."""
    loaders = [FileLoader(namespace, spec) for spec in specs]
    loaded_counts_df = row_counts(
        {loader.table: namespace.table(loader.table) for loader in loaders}
    )
    rejected_counts_df = row_counts(
        {loader.table: namespace.table(loader.rejects_table) for loader in loaders}
    )
    return loaded_counts_df.join(
        rejected_counts_df.withColumnRenamed("row_count", "rejected_count"),
        "table_name",
    )
