"""Detect values that parse without error but incorrectly, and propose the likely intended value.

Each candidate string has two interpretations. Bayes' rule combines the prior odds of the alternative
format with the likelihood of each interpretation given the row's context.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import NUMERIC_FORMAT, to_month_first_date
from spendlens.functions.money import to_amount
from spendlens.operators.cleaning import fill_labels, parse_dates, parse_money
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import number_rows_by_key
from spendlens.plans.shapes import union_by_name, with_pushdown_barrier
from spendlens.sources.scratch import materialize

MIN_CONFIDENCE = 0.5

# Ids increase with booking time, so this many consecutive rows in id order were booked at about the same time.
ROWS_PER_BLOCK = 128

# An id that appears on more rows than this within a block is a placeholder and does not indicate booking time.
_MAX_ROWS_PER_ID = 8

# 1.234,56 and 742,8 are almost always misparsed. 1.234 is usually correct, since three decimal places do occur.
_DECIMAL_COMMA = r"^[\s$+-]*+(?:\d{1,3}(?:\.\d{3})++|\d++),\d\d?[\s$]*+\z"
_THOUSANDS_POINT = r"^[\s$+-]*+[1-9]\d{0,2}\.\d{3}[\s$]*+\z"
_PRIOR_ODDS = {"decimal_comma": 1000.0, "thousands_point": 0.02}

_MIN_LOG_SPREAD = 0.25


def detect_misread_values(raw: DataFrame) -> DataFrame:
    """Return one row per likely misparsed date or amount: raw, parsed and proposed values, reason and confidence."""
    findings = run_concurrently(
        raw.sparkSession,
        lambda: detect_misread_dates(parse_dates(raw)),
        lambda: detect_misread_amounts(fill_labels(parse_money(raw))),
    )
    return union_by_name(*findings)


def detect_misread_dates(expenses: DataFrame) -> DataFrame:
    """Find numeric dates that fit the dates of neighbouring ids much better when parsed month-first.

    Unambiguous dates give the distribution of lags between an expense and its neighbours. Strings valid
    in only one format, such as 1/15/2024, give the month-first prior. Only the order of the ids matters,
    and a row with a placeholder id is compared with the ledger's median date instead.
    """
    parsed = F.col("expense_date")
    swapped = F.col("swapped")
    rows = materialize(
        with_pushdown_barrier(
            expenses, "swapped", to_month_first_date(F.col("date_raw"))
        ).select(
            "expense_id",
            "area_id",
            "date_raw",
            parsed,
            swapped,
            F.coalesce(parsed != swapped, F.lit(False)).alias("ambiguous"),
        )
    )
    dated_rows = materialize(
        _with_estimated_booking_date(rows.filter(parsed.isNotNull()))
    )
    booking_date = F.col("booked_about")
    median_date = F.date_from_unix_date(
        F.lit(dated_rows.agg(F.percentile_approx(F.unix_date(parsed), 0.5)).first()[0])
    )

    def log_likelihood_ratio(reference_date: Column) -> Column:
        lag_counts = _lag_histogram(
            dated_rows.filter(~F.col("ambiguous") & reference_date.isNotNull()),
            reference_date,
        )
        return _log_density(swapped, reference_date, lag_counts) - _log_density(
            parsed, reference_date, lag_counts
        )

    log_ratio = F.when(
        booking_date.isNotNull(), log_likelihood_ratio(booking_date)
    ).otherwise(log_likelihood_ratio(median_date))
    log_odds = _month_first_log_odds(rows) + log_ratio
    return _build_findings(
        dated_rows.filter("ambiguous"),
        "date_raw",
        parsed,
        swapped,
        F.lit("month_first"),
        log_odds,
    )


def detect_misread_amounts(expenses: DataFrame) -> DataFrame:
    """Find amounts with a decimal comma or dot thousands separator, scored against typical amounts for their type."""
    text = F.col("amount_raw")
    parsed = F.col("amount")
    proposed = F.col("meant")
    reason = F.when(text.rlike(_DECIMAL_COMMA), "decimal_comma").when(
        text.rlike(_THOUSANDS_POINT), "thousands_point"
    )
    rows = expenses.filter(parsed != 0).withColumn("reason", reason)
    amount_stats = (
        rows.filter(F.isnull("reason"))
        .groupBy("expense_type")
        .agg(
            F.avg(_log_abs_amount(parsed)).alias("usual"),
            F.stddev(_log_abs_amount(parsed)).alias("spread"),
        )
    )

    def log_likelihood(amount: Column) -> Column:
        """Score with a heavy-tailed Student's t, so an outlier penalises an interpretation without ruling it out."""
        z_score = (_log_abs_amount(amount) - F.col("usual")) / F.greatest(
            "spread", F.lit(_MIN_LOG_SPREAD)
        )
        return F.coalesce(-2.5 * F.log1p(z_score**2 / 4), F.lit(0.0))

    prior_log_odds = F.coalesce(
        *[
            F.when(F.col("reason") == name, math.log(odds))
            for name, odds in _PRIOR_ODDS.items()
        ]
    )
    candidates = rows.filter(F.isnotnull("reason")).withColumn(
        "meant", to_amount(F.translate(text, ",.", ".,"))
    )
    candidates = join_lookup(
        candidates.filter(proposed != parsed), amount_stats, ["expense_type"]
    )
    return _build_findings(
        candidates,
        "amount_raw",
        parsed,
        proposed,
        F.col("reason"),
        prior_log_odds + log_likelihood(proposed) - log_likelihood(parsed),
    )


def _with_estimated_booking_date(dated_rows: DataFrame) -> DataFrame:
    """Add ``booked_about``: the median date of the row's block in id order, or null for a placeholder id."""
    row_count = dated_rows.count()
    ranked = number_rows_by_key(
        dated_rows, "expense_id", ["date_raw", "area_id"], "rank", row_count
    )
    # Merge the remainder into the last block so that no block has too few dates.
    block = F.least(
        F.expr(f"(rank - 1) div {ROWS_PER_BLOCK}"),
        F.lit(row_count // ROWS_PER_BLOCK - 1),
    )
    has_reliable_id = (
        F.count("*").over(Window.partitionBy("block", "expense_id")) <= _MAX_ROWS_PER_ID
    )
    median = F.percentile_approx(
        F.when(F.col("tells_time"), F.col("expense_date")), 0.5
    )
    return (
        ranked.withColumn("block", block)
        .repartition("block")
        .withColumn("tells_time", has_reliable_id)
        .withColumn(
            "booked_about",
            F.when(F.col("tells_time"), median.over(Window.partitionBy("block"))),
        )
        .select(*dated_rows.columns, "booked_about")
    )


def _lag_histogram(unambiguous_rows: DataFrame, reference_date: Column) -> Column:
    """Build a map from ``_lag_bucket`` to row count. Bucket widths double, so there are fewer than 50 entries."""
    buckets = (
        unambiguous_rows.groupBy(_lag_bucket(F.col("expense_date"), reference_date))
        .count()
        .collect()
    )
    return F.create_map(*[F.lit(value) for bucket in buckets for value in bucket]).cast(
        "map<int,bigint>"
    )


def _month_first_log_odds(rows: DataFrame) -> float:
    """Estimate the prior log odds of month-first versus day-first from numeric dates valid in only one format."""
    valid_day_first = F.isnotnull("expense_date") & NUMERIC_FORMAT.fits(
        F.col("date_raw")
    )
    valid_month_first = F.isnotnull("swapped")
    month_first_count, day_first_count = rows.agg(
        F.count_if(valid_month_first & ~valid_day_first),
        F.count_if(valid_day_first & ~valid_month_first),
    ).first()
    return math.log((month_first_count + 1) / (day_first_count + 2))


def _log_density(date: Column, reference_date: Column, lag_counts: Column) -> Column:
    """Return the log density (unambiguous rows per day) of the lag bucket that contains ``date``."""
    bucket = _lag_bucket(date, reference_date)
    log_bucket_width = F.greatest(F.abs(bucket) - 1, F.lit(0)) * math.log(2)
    return F.log1p(F.coalesce(lag_counts[bucket], F.lit(0))) - log_bucket_width


def _lag_bucket(date: Column, reference_date: Column) -> Column:
    """Bucket the lag from ``reference_date`` on a log2 scale (0, 1, 2-3, 4-7, ... days), negative for earlier dates."""
    lag = F.datediff(date, reference_date)
    return (F.signum(lag) * F.ceil(F.log2(1 + F.abs(lag)))).cast("int")


def _log_abs_amount(amount: Column) -> Column:
    return F.log(F.abs(amount))


def _build_findings(
    candidates: DataFrame,
    raw_col: str,
    parsed: Column,
    proposed: Column,
    reason: Column,
    log_odds: Column,
) -> DataFrame:
    confidence = F.round(1 / (1 + F.exp(-log_odds)), 4)
    return (
        with_pushdown_barrier(candidates, "confidence", confidence)
        .filter(F.col("confidence") > MIN_CONFIDENCE)
        .select(
            "expense_id",
            "area_id",
            F.lit(raw_col).alias("column_name"),
            F.col(raw_col).alias("raw_value"),
            parsed.cast("string").alias("read_as"),
            proposed.cast("string").alias("proposed_value"),
            reason.alias("reason"),
            "confidence",
        )
    )
