"""Row-level data quality checks on the ledger: overall counts, per-area scorecards and exception lists."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spendlens.functions import labels
from spendlens.functions.dates import to_date, to_short_date
from spendlens.functions.money import sum_counts, percent_of
from spendlens.operators.cleaning import fill_blank, type_values
from spendlens.operators.duplicates import duplicate_keys
from spendlens.operators.integrity import catalog_ids
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import combine_summaries


def missing_label_rules() -> dict[str, Column]:
    """Return one predicate per label column, matching the raw rows that cleaning fills with a default."""
    return {
        "missing_cost_center": labels.is_blank(F.col("cost_center")),
        "missing_expense_type": F.isnull("expense_type"),
        "missing_approver": labels.is_null_or_in(
            F.col("approver"), labels.PENDING_MARKERS
        ),
    }


def defect_rules() -> dict[str, Column]:
    """Return the six defect predicates for ``type_values`` output, keyed by metric name. They never evaluate to null."""
    return {
        **missing_label_rules(),
        "failed_count": conversion_failed("amount_raw", "amount"),
        "unparsed_count": F.isnull("expense_date"),
        "negative_count": _is_negative("amount"),
    }


def conversion_failed(src: str, dst: str) -> Column:
    """Check whether a non-null ``src`` converted to a null ``dst``. Null input is not a failure."""
    return F.isnotnull(src) & F.isnull(dst)


def rule_counts(rules: Mapping[str, Column]) -> list[Column]:
    """Build one conditional count per rule, so all rules are evaluated in a single scan."""
    return [F.count_if(rule).alias(name) for name, rule in rules.items()]


def missing_counts(
    raw: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with the number of rows matching each missing-value rule."""
    return raw.agg(*rule_counts(rules or missing_label_rules()))


def failed_conversions(
    df: DataFrame, src: str = "amount_raw", dst: str = "amount"
) -> DataFrame:
    """Return one row with the count of non-null values that failed to convert."""
    return df.agg(F.count_if(conversion_failed(src, dst)).alias("failed_count"))


def unparsed_dates(df: DataFrame, col: str = "expense_date") -> DataFrame:
    """Return one row with the count of null dates, including those missing from the source."""
    return df.agg(F.count_if(F.isnull(col)).alias("unparsed_count"))


def negative_amounts(df: DataFrame, col: str = "amount") -> DataFrame:
    """Return one row with the count of negative amounts."""
    return df.agg(F.count_if(_is_negative(col)).alias("negative_count"))


def cleaning_checks(raw: DataFrame) -> DataFrame:
    """Return one row with counts of each defect and of cost centers still missing after filling blanks."""
    return _with_checked_values(raw).agg(*_cleaning_counts())


def observe_cleaning_checks(raw: DataFrame, observation: Observation) -> DataFrame:
    """Return ``raw`` unchanged, with an observation that collects ``cleaning_checks`` during the first action's scan."""
    return (
        _with_checked_values(raw)
        .observe(observation, *_cleaning_counts())
        .select(raw.columns)
    )


def area_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Count total rows, rows with each defect and defect-free rows per area id."""
    rules = defect_rules()
    counts = rule_counts({**rules, "clean_rows": ~F.greatest(*rules.values())})
    scorecard = (
        type_values(raw)
        .groupBy("area_id")
        .agg(F.count("*").alias("total_rows"), *counts)
    )
    return scorecard.withColumn("pct_clean", percent_of("clean_rows", "total_rows"))


def audit_rules() -> dict[str, Column]:
    """Return the row-level predicates for auditing the raw ledger, keyed by issue name."""
    date_raw = F.col("date_raw")
    amount_raw = F.col("amount_raw")
    return {
        "null_cost_center": F.isnull("cost_center"),
        "null_expense_type": F.isnull("expense_type"),
        "missing_approver": missing_label_rules()["missing_approver"],
        "unparsed_short_date": to_short_date(date_raw).isNull(),
        "unparsed_date": to_date(date_raw).isNull(),
        "formatted_amount": amount_raw.contains("$") | amount_raw.contains(","),
    }


def issue_rates(raw: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Return the count and percentage of affected rows for each rule and for duplicate ids (``repeated_id``)."""
    rules = rules or audit_rules()
    counts = combine_summaries(
        raw.agg(F.count("*").alias("total_rows"), *rule_counts(rules)),
        duplicate_keys(raw).agg(sum_counts("row_count").alias("repeated_id")),
    )
    issues = counts.unpivot("total_rows", [*rules, "repeated_id"], "issue", "row_count")
    return issues.select(
        "issue", "row_count", percent_of("row_count", "total_rows").alias("pct_rows")
    )


def expense_exceptions(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Return rows with defects that cleaning cannot fix, with one boolean flag per defect."""
    flags = {
        "no_date": F.isnull("expense_date"),
        "no_amount": F.isnull("amount"),
        "negative": _is_negative("amount"),
        "bad_area": F.isnull("catalog_rows"),
    }
    return (
        join_lookup(raw, catalog_ids(areas), ["area_id"])
        .transform(type_values)
        .withColumns(flags)
        .filter(F.greatest(*flags))
        .select("expense_id", "area_id", "date_raw", "amount_raw", *flags)
    )


def _with_checked_values(raw: DataFrame) -> DataFrame:
    return fill_blank(
        type_values(raw).withColumn("filled", F.col("cost_center")), "filled"
    )


def _cleaning_counts() -> list[Column]:
    return rule_counts(
        {
            **defect_rules(),
            "missing_cost_center_after": labels.is_blank(F.col("filled")),
        }
    )


def _is_negative(col: str) -> Column:
    return F.isnotnull(col) & (F.col(col) < 0)
