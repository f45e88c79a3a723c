"""Streaming data quality monitors for the expense feed: weekly defect counts, late postings and reused IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.dates import quarter_end, utc_date
from spendlens.functions.money import sum_counts, sum_or_zero
from spendlens.operators.cleaning import type_values
from spendlens.operators.quality import defect_rules, rule_counts
from spendlens.plans.shapes import union_by_name
from spendlens.sources.namespace import Namespace
from spendlens.streaming.feed import first_deliveries, typed_deliveries
from spendlens.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    initial_state_stream,
    start_upserts,
)

QUALITY_WINDOWS = "quality_windows"
LATE_POSTINGS = "late_postings"
REUSED_IDS = "reused_ids"


def quality_windows(
    namespace: Namespace,
    feed: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    days: int = 7,
) -> StreamingQuery:
    """Upsert delivery defect counts for each sliding window of ``days`` UTC days into ``QUALITY_WINDOWS``."""
    checked_columns = (
        "date_raw",
        "amount_raw",
        "cost_center",
        "expense_type",
        "approver",
    )
    deliveries = type_values(first_deliveries(feed, "sent_at", *checked_columns))
    sent_date = utc_date(F.col("sent_at"))
    defect_counts = (
        deliveries.withColumn(
            "start_date",
            F.explode(F.array(*[F.date_sub(sent_date, lag) for lag in range(days)])),
        )
        .groupBy("start_date")
        .agg(F.count("*").alias("total_rows"), *rule_counts(defect_rules()))
    )
    return start_upserts(
        namespace, QUALITY_WINDOWS, defect_counts, ["start_date"], trigger
    )


def late_postings(
    namespace: Namespace, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert totals of expenses sent after their quarter ended into ``LATE_POSTINGS``, by area and quarter."""
    expense_date = F.col("expense_date")
    totals = (
        typed_deliveries(feed)
        .withColumn(
            "days_late",
            F.datediff(utc_date(F.col("sent_at")), quarter_end(expense_date)),
        )
        .filter(F.col("days_late") >= 1)
        .groupBy(
            "area_id",
            F.year(expense_date).alias("year"),
            F.quarter(expense_date).alias("quarter"),
        )
        .agg(
            F.count("*").alias("late_rows"),
            sum_or_zero("amount").alias("late_amount"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    return start_upserts(
        namespace, LATE_POSTINGS, totals, ["area_id", "year", "quarter"], trigger
    )


def reused_ids(
    namespace: Namespace,
    feed: DataFrame,
    ledger: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert incoming expense IDs that also appear in the ledger or another delivery into ``REUSED_IDS``.

    The ledger's ID counts seed the streaming state on the first run. Later batches update only the IDs they contain.
    """
    ledger_counts = initial_state_stream(
        namespace, f"{REUSED_IDS}_opening", ledger.groupBy("expense_id").count()
    )
    duplicate_ids = (
        union_by_name(ledger_counts, first_deliveries(feed, "expense_id", "sent_at"))
        .groupBy("expense_id")
        .agg(
            F.count("delivery_id").alias("deliveries"),
            sum_counts("count").alias("ledger_rows"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(
            (F.col("deliveries") > 0) & (F.col("deliveries") + F.col("ledger_rows") > 1)
        )
    )
    return start_upserts(namespace, REUSED_IDS, duplicate_ids, ["expense_id"], trigger)
