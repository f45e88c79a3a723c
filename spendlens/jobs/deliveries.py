"""Incrementally update tables from batches of expense deliveries. Replayed deliveries are applied only once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import sum_or_zero
from spendlens.jobs.clean import (
    LAST_BATCH,
    LEDGER,
    LedgerError,
    append_batch,
    recover_last_batch,
    with_delivery_ids,
)
from spendlens.operators.cleaning import clean_values, type_values
from spendlens.operators.periods import actuals_by_period
from spendlens.operators.profiling import id_summary
from spendlens.plans.ordering import number_rows
from spendlens.plans.shapes import union_by_name
from spendlens.schemas import AREA_QUARTER, CLEAN_COLUMNS, TOTAL
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import scratch_scope

PERIOD_TOTALS = "period_totals"
DELIVERY_JOURNAL = "period_totals_deliveries"

_LEDGER_COLUMNS = ("expense_uid", "delivery_id", *CLEAN_COLUMNS)

log = logging.getLogger(__name__)


def init_ledger(namespace: Namespace, cleaned_df: DataFrame) -> None:
    """Write a cleaned ledger with a ``delivery_id`` column, which is null for the initial rows."""
    namespace.clear(LAST_BATCH)
    namespace.replace(LEDGER, with_delivery_ids(cleaned_df))


def append_deliveries(namespace: Namespace, batch_df: DataFrame) -> None:
    """Clean new deliveries and append them to the ledger, continuing its ID sequence in ``sent_at`` order."""
    if "delivery_id" not in namespace.table(LEDGER).columns:
        init_ledger(namespace, namespace.table(LEDGER))
    existing_count = recover_last_batch(namespace)
    with scratch_scope():
        new_df = _filter_new_deliveries(batch_df, namespace.table(LEDGER))
        numbered_df = number_rows(
            new_df, ["sent_at", "delivery_id"], "expense_uid", first=existing_count + 1
        )
        if new_count := numbered_df.count():
            append_batch(namespace, clean_values(numbered_df).select(*_LEDGER_COLUMNS))
    log.info("appended %d deliveries to %d rows", new_count, existing_count)


def verify_ledger_ids(namespace: Namespace) -> None:
    """Raise ``LedgerError`` unless the ledger's IDs are exactly 1 to N."""
    row_count, distinct_count, min_uid, max_uid = id_summary(
        namespace.table(LEDGER)
    ).first()
    if row_count and (distinct_count, min_uid, max_uid) != (row_count, 1, row_count):
        raise LedgerError(
            f"{row_count} rows carry {distinct_count} different ids from {min_uid} to {max_uid}"
        )


def init_period_totals(namespace: Namespace, expenses_df: DataFrame) -> None:
    """Initialize the totals per area and quarter from the ledger. Later merges do not read the ledger again."""
    opening_df = actuals_by_period(expenses_df).select(
        *AREA_QUARTER,
        F.col("total_actual").alias("opening_total"),
        F.lit(None).cast(TOTAL).alias("added_total"),
        F.lit(0).alias("added_rows"),
        F.lit(False).alias("is_new"),
        F.lit(0).alias("batch_no"),
    )
    staged_version = namespace.stage(PERIOD_TOTALS, _combine_totals(opening_df))
    namespace.clear(DELIVERY_JOURNAL)
    namespace.commit(PERIOD_TOTALS, staged_version)


def merge_period_totals(namespace: Namespace, batch_df: DataFrame) -> None:
    """Merge new deliveries into the period totals.

    Deliveries are first journaled under a batch number, and the totals record the last merged batch
    as a high-water mark. The next run therefore picks up any entries left by an interrupted run.
    """
    totals_df = namespace.table(PERIOD_TOTALS)
    batch_no = (totals_df.agg(F.max("batch_no")).first()[0] or 0) + 1
    deliveries_df = batch_df.select(
        "delivery_id",
        "area_id",
        "date_raw",
        "amount_raw",
        F.lit(batch_no).alias("batch_no"),
    )
    namespace.create(DELIVERY_JOURNAL, deliveries_df.schema)
    namespace.append(
        DELIVERY_JOURNAL,
        _filter_new_deliveries(deliveries_df, namespace.table(DELIVERY_JOURNAL)),
    )

    unmerged_df = namespace.table(DELIVERY_JOURNAL).filter(
        F.col("batch_no") == batch_no
    )
    if unmerged_df.isEmpty():
        return
    batch_totals_df = actuals_by_period(
        type_values(unmerged_df),
        added_rows=F.count("*"),
        is_new=F.lit(True),
        batch_no=F.lit(batch_no),
    ).withColumnRenamed("total_actual", "added_total")
    namespace.replace(
        PERIOD_TOTALS, _combine_totals(union_by_name(totals_df, batch_totals_df))
    )


def period_totals(namespace: Namespace) -> DataFrame:
    """Return the stored totals: the opening amount, the amount added by deliveries and whether the area-quarter is new."""
    return namespace.table(PERIOD_TOTALS).drop("batch_no")


def _filter_new_deliveries(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop deliveries that are already in ``existing_df``."""
    # IDs increase over time, so filtering on the batch's ID range lets Parquet skip most of the stored data.
    min_id, max_id = batch_df.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    existing_ids_df = existing_df.select("delivery_id").filter(
        F.col("delivery_id").between(F.lit(min_id), F.lit(max_id))
    )
    return batch_df.distinct().join(existing_ids_df, "delivery_id", "left_anti")


def _combine_totals(partial_totals_df: DataFrame) -> DataFrame:
    opening_total = sum_or_zero("opening_total")
    added_total = sum_or_zero("added_total")
    return partial_totals_df.groupBy(AREA_QUARTER).agg(
        opening_total.alias("opening_total"),
        added_total.alias("added_total"),
        (opening_total + added_total).cast(TOTAL).alias("total_actual"),
        F.sum("added_rows").alias("added_rows"),
        F.every("is_new").alias("is_new"),
        F.max("batch_no").alias("batch_no"),
    )
