"""Data quality queries: row-level checks, key integrity and report reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import (
    checklist,
    cleaning,
    duplicates,
    integrity,
    quality,
    reconciliation,
)
from spendlens.operators.periods import preaggregate_by_quarter
from spendlens.operators.variance import quarterly_variance
from spendlens.plans.shapes import union_with_labels
from spendlens.queries.data import QueryInputs
from spendlens.schemas import BUDGET, EXPENSES_RAW, LOADED_TABLES
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import materialize


def audit_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks the report depends on and return the failure count for each."""
    inputs = QueryInputs(spark, data_dir)
    return checklist.audit_checklist(inputs.expenses_raw, inputs.budget, inputs.areas)


def cleaning_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed conversions and the rows changed by each fill rule in a single scan."""
    return quality.cleaning_checks(QueryInputs(spark, data_dir).expenses_raw)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing cost center, expense type or approver."""
    return quality.missing_counts(QueryInputs(spark, data_dir).expenses_raw)


def failed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount strings that fail to parse."""
    return quality.failed_conversions(QueryInputs(spark, data_dir).amounts)


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose date is null after parsing."""
    return quality.unparsed_dates(
        cleaning.parse_dates(QueryInputs(spark, data_dir).expenses_raw)
    )


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative amounts."""
    return quality.negative_amounts(QueryInputs(spark, data_dir).amounts)


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of raw ledger rows affected by each type of data quality issue."""
    return quality.issue_rates(QueryInputs(spark, data_dir).expenses_raw)


def area_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each area on the quality of its expense data."""
    return quality.area_quality_scorecard(QueryInputs(spark, data_dir).expenses_raw)


def expense_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger rows that cleaning cannot fix, for accountants to review."""
    inputs = QueryInputs(spark, data_dir)
    exceptions = quality.expense_exceptions(inputs.expenses_raw, inputs.areas)
    return Namespace.fresh(spark, "audit").replace("expense_exceptions", exceptions)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check primary key uniqueness for the three loaded tables."""
    inputs = QueryInputs(spark, data_dir)
    results = {
        spec.name: integrity.key_uniqueness(inputs.read(spec), spec.key)
        for spec in LOADED_TABLES
    }
    return union_with_labels(results, "table_name")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area ids in the expenses or budget that are missing from the catalog."""
    inputs = QueryInputs(spark, data_dir)
    results = {
        spec.name: integrity.orphan_keys(inputs.read(spec), inputs.areas)
        for spec in (EXPENSES_RAW, BUDGET)
    }
    return union_with_labels(results, "table_name")


def suggest_area_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely area for spend excluded from the report by a missing or unknown area id."""
    inputs = QueryInputs(spark, data_dir)
    return integrity.suggest_area_ids(inputs.amounts, inputs.areas)


def areas_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog areas with no expenses."""
    inputs = QueryInputs(spark, data_dir)
    return integrity.areas_without_spend(inputs.areas, inputs.expenses_raw)


def catalog_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized area names in the expenses or budget that do not match the catalog."""
    inputs = QueryInputs(spark, data_dir)
    return integrity.catalog_name_mismatches(
        inputs.expenses_raw, inputs.budget, inputs.areas
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses with duplicate content, ignoring their ids."""
    return duplicates.duplicate_rows(QueryInputs(spark, data_dir).expenses_raw)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expense ids that appear in more than one row."""
    return duplicates.duplicate_keys(QueryInputs(spark, data_dir).expenses_raw)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster expense ids linked directly or transitively by duplicate content, for review."""
    return duplicates.duplicate_clusters(QueryInputs(spark, data_dir).expenses_raw)


def near_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments: same area, vendor and amount within a week, regardless of format."""
    return duplicates.near_duplicate_payments(QueryInputs(spark, data_dir).expenses)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quarterly report total with the ledger to detect dropped or double-counted spend."""
    inputs = QueryInputs(spark, data_dir)
    spending = materialize(preaggregate_by_quarter(inputs.expenses, ["area_id"]))
    return reconciliation.reconcile_totals(
        spending, quarterly_variance(spending, inputs.budget, inputs.areas)
    )


def reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the spend that the quarterly report drops or double-counts, by reason."""
    inputs = QueryInputs(spark, data_dir)
    return reconciliation.reconciliation_bridge(
        inputs.expenses, inputs.budget, inputs.areas
    )
