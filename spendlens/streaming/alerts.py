"""Streaming alerts that identify the first delivery to breach an area's monthly budget.

Deliveries are ordered by event time (``sent_at``) rather than arrival time, so late data can change or
retract an alert. Keeping a month's deliveries in one state entry would not scale to high-volume areas.
They are appended to a journal instead, and each area-month's state holds only its total and its alert.

The journal is partitioned by month and area bucket, and each micro-batch reads only the affected partitions.
A batch cannot affect anything sent before its earliest delivery, so replay starts from that event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.money import null_to_zero, total
from spendlens.operators.budget import approved_amounts
from spendlens.operators.periods import actuals_by_period
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import running_sum
from spendlens.plans.shapes import union_by_name
from spendlens.schemas import AREA_MONTH, TOTAL
from spendlens.sources.folders import Folder
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import Measured, cached, materialize_with_stats
from spendlens.streaming.feed import monthly_deliveries
from spendlens.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    UpsertTable,
    start_foreach_batch,
)

BUDGET_ALERTS = "budget_alerts"
JOURNAL = f"_{BUDGET_ALERTS}_journal"

# Determines the journal's partition layout, so it must not change once a stream has run.
_AREA_BUCKETS = 8
_JOURNAL_PARTITION_COLUMNS = ["month_num", "area_bucket"]

_MONTH_COLUMNS = [*AREA_MONTH, "month_budget", "month_total"]
_ALERT_SCHEMA = """area_id string, month_num int, month_budget decimal(25,2), month_total decimal(25,2),
    delivery_id bigint, sent_at timestamp, running_total decimal(25,2)"""


def budget_alerts(
    namespace: Namespace,
    feed: DataFrame,
    expenses: DataFrame,
    budget: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the first delivery that breaches each area-month's budget into ``BUDGET_ALERTS``.

    The ledger and budget are snapshotted on the stream's first run. Months that were already over budget
    at that point raise no alert.
    """
    within_budget = namespace.seed(
        f"{BUDGET_ALERTS}_opening", _months_within_budget(expenses, budget)
    )
    alerts = UpsertTable(
        namespace,
        BUDGET_ALERTS,
        StructType.fromDDL(_ALERT_SCHEMA),
        AREA_MONTH,
        visible="delivery_id IS NOT NULL",
        hidden=["month_total"],
    )

    journal = namespace.root / JOURNAL

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn(
                "area_bucket", F.pmod(F.hash("area_id"), F.lit(_AREA_BUCKETS))
            )
        ) as bucketed:
            _, deltas = run_concurrently(
                namespace.spark,
                lambda: _append_to_journal(journal, bucketed),
                lambda: materialize_with_stats(_aggregate_monthly_deltas(bucketed)),
            )
        months = materialize_with_stats(
            _get_affected_months(
                deltas.frame, within_budget, alerts.before(batch_id, deltas)
            )
        )
        if months.row_count:
            alerts.upsert(
                _find_first_breaches(
                    months,
                    _read_journal_partitions(months.frame, journal, bucketed.schema),
                ),
                batch_id,
            )

    # Parquet predicate pushdown can skip old journal files on an integer, but not on Spark's default timestamp type.
    deliveries = (
        monthly_deliveries(feed)
        .withColumn("sent_micros", F.unix_micros("sent_at"))
        .drop("sent_at")
    )
    return start_foreach_batch(
        namespace, BUDGET_ALERTS, deliveries, process_batch, trigger
    )


def _months_within_budget(expenses: DataFrame, budget: DataFrame) -> DataFrame:
    return (
        approved_amounts(budget)
        .join(actuals_by_period(expenses, grain="month"), AREA_MONTH, "left")
        .select(
            *AREA_MONTH,
            F.col("budget_amount").alias("month_budget"),
            null_to_zero("total_actual").alias("opening"),
        )
        .filter(F.col("opening") <= F.col("month_budget"))
    )


def _append_to_journal(journal: Folder, batch_df: DataFrame) -> None:
    batch_df.hint("rebalance", *_JOURNAL_PARTITION_COLUMNS).write.mode(
        "append"
    ).partitionBy(_JOURNAL_PARTITION_COLUMNS).parquet(journal.uri)


def _read_journal_partitions(
    months: DataFrame, journal: Folder, schema: StructType
) -> DataFrame:
    """Read the journal partitions for the given area-months without listing any other partitions."""
    partitions = months.select(_JOURNAL_PARTITION_COLUMNS).distinct().collect()
    paths = [
        f"{journal.uri}/month_num={month}/area_bucket={bucket}"
        for month, bucket in partitions
    ]
    return (
        journal.spark.read.schema(schema)
        .option("basePath", journal.uri)
        .parquet(*paths)
    )


def _aggregate_monthly_deltas(batch_df: DataFrame) -> DataFrame:
    by_month = batch_df.groupBy("area_id", *_JOURNAL_PARTITION_COLUMNS)
    return by_month.agg(
        total("amount").alias("added"), F.min("sent_micros").alias("since")
    )


def _get_affected_months(
    deltas: DataFrame, within_budget: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return each affected area-month's new total, replay start (``since``) and still-valid alert (``standing``)."""
    alert = F.struct("sent_at", "delivery_id", "running_total")
    return (
        within_budget.join(deltas, AREA_MONTH)
        .join(previous_state.drop("month_budget"), AREA_MONTH, "left")
        .withColumn(
            "month_total",
            (F.coalesce("month_total", "opening") + F.col("added")).cast(TOTAL),
        )
        .withColumn(
            "standing", F.when(F.unix_micros("sent_at") < F.col("since"), alert)
        )
        .select(*_MONTH_COLUMNS, "area_bucket", "since", "standing")
    )


def _find_first_breaches(months: Measured, journal: DataFrame) -> DataFrame:
    """Return the first delivery that breaches each affected area-month's budget, or null alert columns if none does."""
    sent_micros = F.col("sent_micros")
    amount = F.col("amount")
    recent_deliveries = journal.filter(
        sent_micros >= months.frame.agg(F.min("since")).first()[0]
    )
    replayed = (
        join_lookup(recent_deliveries, months, AREA_MONTH, "inner")
        .filter(sent_micros >= F.col("since"))
        .select(*_MONTH_COLUMNS, sent_micros, "delivery_id", amount)
        # Deduplicate, because a batch retried after a restart is appended to the journal twice.
        .distinct()
    )
    # Subtracting a reverse running sum from the monthly total avoids reading older deliveries.
    reverse_sums = running_sum(
        replayed,
        AREA_MONTH,
        [sent_micros.desc(), F.desc("delivery_id")],
        amount,
        "from_here_on",
    )
    running_total = (F.col("month_total") - F.col("from_here_on") + amount).cast(TOTAL)
    alert = F.struct(
        F.timestamp_micros(sent_micros).alias("sent_at"),
        "delivery_id",
        running_total.alias("running_total"),
    )
    candidates = union_by_name(
        months.frame.select(*_MONTH_COLUMNS, F.col("standing").alias("alert")),
        reverse_sums.filter(running_total > F.col("month_budget")).select(
            *_MONTH_COLUMNS, alert.alias("alert")
        ),
    )
    return (
        candidates.groupBy(_MONTH_COLUMNS)
        .agg(F.min("alert").alias("alert"))
        .select(*_MONTH_COLUMNS, "alert.*")
    )
