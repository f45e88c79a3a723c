"""Streaming ingestion jobs that clean incoming expenses and write each exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlens.jobs.load import FileLoader
from spendlens.operators.cleaning import clean_values
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import materialize_with_stats
from spendlens.sources.staging import Uploads
from spendlens.streaming.feed import first_deliveries
from spendlens.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    start,
    start_foreach_batch,
)

DELIVERED_EXPENSES = "delivered_expenses"
UPLOADED_EXPENSES = "uploaded_expenses"


def clean_deliveries(
    namespace: Namespace, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate and clean deliveries, then append them to ``DELIVERED_EXPENSES``.

    Spark's file sink logs the files of each committed batch, and readers see only those files. A session
    that has already read the table must call ``Namespace.refresh`` to see later batches.
    """
    cleaned = clean_values(first_deliveries(feed, "sent_at", *EXPENSES_RAW.columns))
    namespace.create(DELIVERED_EXPENSES, cleaned.schema)
    writer = cleaned.writeStream.format("parquet").option(
        "path", namespace.location(DELIVERED_EXPENSES)
    )
    return start(namespace, DELIVERED_EXPENSES, writer, trigger)


def load_expense_files(
    namespace: Namespace,
    uploads: Uploads,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load and clean expense files into ``UPLOADED_EXPENSES`` as they are staged, and quarantine invalid lines."""
    loader = FileLoader(
        namespace, EXPENSES_RAW, UPLOADED_EXPENSES, prepare=clean_values
    )
    # Only the first batch after a restart can be a retry of a partially written batch.
    may_be_retry = namespace.has_table(loader.table)
    loader.create_tables()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        lines = uploads.arrived_lines(batch_df)
        loader.store_lines(
            lines,
            (
                materialize_with_stats(lines.select("file_name").distinct())
                if may_be_retry
                else None
            ),
        )
        may_be_retry = False

    return start_foreach_batch(
        namespace,
        UPLOADED_EXPENSES,
        uploads.arrivals(files_per_batch),
        process_batch,
        trigger,
    )
