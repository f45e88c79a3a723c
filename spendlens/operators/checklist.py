"""Data quality checks that the variance report depends on, summarized in one pass/fail table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import sum_counts
from spendlens.operators.cleaning import parse_dates, parse_money
from spendlens.operators.duplicates import duplicate_keys, duplicate_rows
from spendlens.operators.integrity import orphan_keys
from spendlens.operators.periods import require_present, explode_months
from spendlens.operators.quality import defect_rules, rule_counts
from spendlens.operators.reconciliation import reconciliation_bridge
from spendlens.plans.shapes import combine_summaries
from spendlens.schemas import AREA_MONTH, AREAS, MONEY

# Maps each check name to a description of what counts as one failure.
CHECKS = {
    "amounts_present": "an expense without any amount text",
    "amounts_convert": "an amount text that gives no amount",
    "dates_convert": "an expense without a readable date",
    "no_negative_amounts": "an amount below zero",
    "no_repeated_expenses": "a further row with the content of another",
    "expense_ids_unique": "a further row with the id of another",
    "area_ids_unique": "a further catalog row of an area",
    "budget_keys_present": "a budget row without an area or without a month",
    "budget_months_valid": "a budget row whose month is not 1 to 12",
    "budget_amounts_present": "a budget row without an amount",
    "budget_months_unique": "a further budget row of an area and month",
    "budget_areas_known": "a budget row of an area that the catalog lacks",
    "budget_complete": "a month that a catalog area has no budget row for",
    "one_currency": "a further currency in the budget",
    "report_loses_nothing": "a dated expense that the quarterly report leaves out",
    "report_repeats_nothing": "an expense that the quarterly report counts once more",
}


def audit_checklist(raw: DataFrame, budget: DataFrame, areas: DataFrame) -> DataFrame:
    """Run all ``CHECKS`` and return one row per check with its ``failures`` count and ``passed`` (no failures)."""
    failure_counts = combine_summaries(
        *_ledger_checks(raw),
        *_budget_checks(budget, areas),
        _report_checks(raw, budget, areas)
    )
    return failure_counts.unpivot(
        [], list(CHECKS), "check_name", "failures"
    ).withColumn("passed", F.col("failures") == 0)


def _ledger_checks(raw: DataFrame) -> list[DataFrame]:
    defects = defect_rules()
    rules = {
        "amounts_present": F.isnull("amount_raw"),
        "amounts_convert": defects["failed_count"],
        "no_negative_amounts": defects["negative_count"],
    }
    return [
        parse_money(raw).agg(*rule_counts(rules)),
        _count_excess_rows(duplicate_rows(raw), "no_repeated_expenses"),
        _count_excess_rows(duplicate_keys(raw), "expense_ids_unique"),
    ]


def _budget_checks(budget: DataFrame, areas: DataFrame) -> list[DataFrame]:
    expected_months = explode_months(areas.select("area_id").distinct())
    missing_months = expected_months.join(
        budget.select(AREA_MONTH).distinct(), AREA_MONTH, "left_anti"
    )
    rules = {
        "budget_keys_present": F.isnull("area_id") | F.isnull("month_num"),
        "budget_months_valid": ~F.col("month_num").between(1, 12),
        "budget_amounts_present": F.isnull("budget_amount"),
    }
    extra_currency_count = F.greatest(
        F.count_distinct(F.upper("currency")) - 1, F.lit(0)
    )
    return [
        _count_excess_rows(duplicate_keys(areas, AREAS.key), "area_ids_unique"),
        _count_excess_rows(
            duplicate_keys(require_present(budget, AREA_MONTH), AREA_MONTH),
            "budget_months_unique",
        ),
        orphan_keys(budget, areas).agg(
            sum_counts("row_count").alias("budget_areas_known")
        ),
        missing_months.agg(F.count("*").alias("budget_complete")),
        budget.agg(*rule_counts(rules), extra_currency_count.alias("one_currency")),
    ]


def _report_checks(raw: DataFrame, budget: DataFrame, areas: DataFrame) -> DataFrame:
    bucket = F.col("bucket")
    row_count = F.col("row_count")
    # Only row counts are needed here, so skip parsing the amounts again.
    expenses = parse_dates(raw).withColumn("amount", F.lit(None).cast(MONEY))
    return reconciliation_bridge(expenses, budget, areas).agg(
        sum_counts(F.when(bucket == "undated", row_count)).alias("dates_convert"),
        sum_counts(
            F.when(bucket.isin("no_area", "unknown_area", "no_budget"), row_count)
        ).alias("report_loses_nothing"),
        sum_counts(F.when(bucket == "catalog_repeats", row_count)).alias(
            "report_repeats_nothing"
        ),
    )


def _count_excess_rows(duplicates: DataFrame, check_name: str) -> DataFrame:
    return duplicates.agg(sum_counts(F.col("row_count") - 1).alias(check_name))
