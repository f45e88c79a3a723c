"""Rank expenses for audit by an anomaly score based on conditional surprisal.

Each aspect measures the frequency of a value within a context, such as a vendor within an area. Its
excess surprisal is the value's surprisal in bits minus the context's entropy, so an area is not
flagged just for having hundreds of vendors. A row's score is the sum over all aspects.

Missing values and spelling variants of known values are not treated as anomalies: the data quality
checks report those.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import (
    AWAITING_APPROVAL,
    PENDING_MARKERS,
    UNCLASSIFIED,
    normalize_name,
)
from spendlens.operators.periods import require_present
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup, join_sparse_lookups
from spendlens.plans.ordering import number_rows
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

# Maps each aspect to its (context column, value column).
ASPECTS = {
    "vendor_for_area": ("area_key", "vendor_key"),
    "approver_for_area": ("area_key", "approver_key"),
    "type_for_vendor": ("vendor_key", "type_key"),
    "amount_for_type": ("type_key", "size_key"),
    "date": ("ledger_key", "expense_date"),
}

SHOWN_COLUMNS = (
    "expense_id",
    "area_id",
    "vendor",
    "expense_type",
    "approver",
    "expense_date",
    "amount",
)

_PLACEHOLDERS = ("", UNCLASSIFIED, AWAITING_APPROVAL, *PENDING_MARKERS)


def score_unusual_expenses(expenses: DataFrame) -> DataFrame:
    """Return every expense with its ``audit_rank``, anomaly ``score`` in bits and top contributing aspect."""
    rows = materialize(_with_keys(expenses.select(*SHOWN_COLUMNS)), "zstd")
    lookups = run_concurrently(
        rows.sparkSession,
        *[partial(_compute_excess_surprisal, rows, aspect) for aspect in ASPECTS],
    )
    max_surprisal = F.greatest(*ASPECTS)
    scored = join_sparse_lookups(rows, list(zip(lookups, ASPECTS.values()))).select(
        *SHOWN_COLUMNS,
        sum(F.coalesce(aspect, F.lit(0.0)) for aspect in ASPECTS).alias("score"),
        F.coalesce(
            *[F.when(F.col(aspect) == max_surprisal, aspect) for aspect in ASPECTS]
        ).alias("main_reason"),
    )
    return number_rows(
        scored, [F.desc("score"), "expense_id"], "audit_rank", row_count=rows.count()
    )


def _with_keys(expenses: DataFrame) -> DataFrame:
    """Add the context and value columns for ``ASPECTS``. Missing names and placeholders get a null key."""
    source_cols = {
        "vendor_key": "vendor",
        "approver_key": "approver",
        "type_key": "expense_type",
    }
    placeholder_hashes = [_name_hash(F.lit(text)) for text in _PLACEHOLDERS]
    amount = F.col("amount").cast("double")
    return expenses.withColumns(
        {key: _name_hash(F.col(name)) for key, name in source_cols.items()}
    ).withColumns(
        {
            **{
                key: F.when(~F.col(key).isin(*placeholder_hashes), F.col(key))
                for key in source_cols
            },
            "area_key": F.upper(F.trim("area_id")),
            "size_key": (F.signum(amount) * F.ceil(F.log2(1 + F.abs(amount)))).cast(
                "int"
            ),
            "ledger_key": F.lit(0),
        }
    )


def _name_hash(name: Column) -> Column:
    return F.xxhash64(normalize_name(F.coalesce(name, F.lit(""))))


def _compute_excess_surprisal(rows: DataFrame, aspect: str) -> Measured:
    """Return the (context, value) pairs with positive excess surprisal, in bits, in a column named after ``aspect``."""
    context_col, value_col = ASPECTS[aspect]
    pair_counts = materialize(
        require_present(rows, [context_col, value_col])
        .groupBy(context_col, value_col)
        .count()
    )
    count = F.col("count")
    mean_log_counts = pair_counts.groupBy(context_col).agg(
        (F.sum(count * F.log2(count)) / F.sum(count)).alias("usual")
    )
    # Multiples of 1/1024 sum exactly, so identical rows get identical scores regardless of summation order.
    excess_surprisal = (F.rint((F.col("usual") - F.log2(count)) * 1024) / 1024).alias(
        aspect
    )
    return materialize_with_stats(
        join_lookup(pair_counts, mean_log_counts, [context_col])
        .select(context_col, value_col, excess_surprisal)
        .filter(F.col(aspect) > 0)
    )
