"""Duplicate expense detection. Uses aggregation rather than pairwise row comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.cleaning import fill_blank
from spendlens.operators.periods import require_present
from spendlens.plans.components import connected_components
from spendlens.plans.lookups import join_lookup, mark_possible_matches
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.scratch import materialize, materialize_with_stats

# The non-key columns of a raw expense.
CONTENT_COLUMNS = tuple(
    name for name in EXPENSES_RAW.columns if name not in EXPENSES_RAW.key
)


def duplicate_keys(df: DataFrame, key: Sequence[str] = EXPENSES_RAW.key) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def content_counts(raw: DataFrame, cols: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Count rows per distinct combination of ``cols``, comparing raw text but treating missing cost centers as equal.

    A first pass counts content hashes, so ``raw`` must be deterministic across scans. Only rows whose hash
    may be duplicated are then shuffled and grouped by value, which keeps the counts exact.
    """
    hashed = fill_blank(raw).select(*cols, F.xxhash64(*cols).alias("_content"))
    duplicate_hashes = materialize_with_stats(
        duplicate_keys(hashed, ["_content"]).select("_content")
    )
    flagged = mark_possible_matches(
        hashed, duplicate_hashes, ["_content"], "_may_repeat"
    )
    is_candidate = F.col("_may_repeat")
    candidate_counts = (
        flagged.filter(is_candidate).groupBy(*cols).agg(F.count("*").alias("row_count"))
    )
    return candidate_counts.unionByName(
        flagged.filter(~is_candidate).select(*cols, F.lit(1).alias("row_count"))
    )


def duplicate_rows(raw: DataFrame, cols: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Return combinations of ``cols`` that occur more than once. Expense ids are ignored by default."""
    return content_counts(raw, cols).filter(F.col("row_count") > 1)


def near_duplicate_payments(expenses: DataFrame, within_days: int = 7) -> DataFrame:
    """Find dates on which an area paid a vendor the same amount again, on the same day or within ``within_days``."""
    payment_key = ["area_id", "vendor", "amount"]
    # The window runs after aggregation, so each partition has at most one row per day.
    last_paid = F.lag("expense_date").over(
        Window.partitionBy(payment_key).orderBy("expense_date")
    )
    return (
        require_present(expenses, [*payment_key, "expense_date"])
        .filter(F.col("amount") > 0)
        .groupBy(*payment_key, "expense_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("expense_id").alias("first_expense_id"),
        )
        .withColumn("last_paid", last_paid)
        .withColumn(
            "previous_date",
            F.when(
                F.datediff("expense_date", "last_paid") <= within_days,
                F.col("last_paid"),
            ),
        )
        .filter((F.col("row_count") > 1) | F.isnotnull("previous_date"))
        .drop("last_paid")
    )


def duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Cluster expense ids for review when rows with identical content link them, directly or transitively."""
    # Scan the ledger once; later steps use a digest in place of its eight text columns.
    digest = F.unhex(F.sha2(F.to_json(F.array(*CONTENT_COLUMNS)), 256))
    digest_counts = materialize(
        fill_blank(raw).groupBy(digest.alias("content"), "expense_id").count()
    )
    shared_digests = (
        digest_counts.groupBy("content")
        .agg(F.min("expense_id").alias("other"), F.max("expense_id").alias("last_id"))
        .filter(F.col("other") != F.col("last_id"))
        .drop("last_id")
    )
    # Linking each id to the minimum id for its digest connects a group with one edge per member.
    edges = (
        join_lookup(digest_counts, shared_digests, ["content"], "inner")
        .select(F.col("expense_id").alias("node"), "other")
        .filter(F.col("node") != F.col("other"))
    )
    members = materialize_with_stats(
        connected_components(edges).withColumnRenamed("node", "expense_id")
    )
    clusters = (
        join_lookup(digest_counts.drop("content"), members, ["expense_id"], "inner")
        .groupBy("component")
        .agg(
            F.min("expense_id").alias("cluster_id"),
            F.count_distinct("expense_id").alias("id_count"),
            F.sum("count").alias("row_count"),
        )
    )
    return join_lookup(members.frame, clusters, ["component"]).drop("component")
