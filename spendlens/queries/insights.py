"""Queries for auditors and planners: outliers, samples, suggested corrections and forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spendlens.models import expense_types, misreads, peer_groups, unusual, year_end
from spendlens.operators import baselines, cost_centers, outliers, sampling, vendors
from spendlens.operators.cleaning import fill_labels
from spendlens.queries.data import QueryInputs
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.namespace import Namespace

log = logging.getLogger(__name__)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses whose amount is an outlier for their expense type."""
    return outliers.amount_outliers(QueryInputs(spark, data_dir).amounts)


def clipped_amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant mean and dispersion of amounts per expense type."""
    return baselines.clipped_amount_baseline(QueryInputs(spark, data_dir).amounts)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of expenses with probability proportional to amount."""
    return sampling.audit_sample(QueryInputs(spark, data_dir).amounts, seed=seed)


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor name variant to a canonical name."""
    return vendors.vendor_name_clusters(QueryInputs(spark, data_dir).expenses_raw)


def suggest_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a cost center for each expense that is missing one."""
    inputs = QueryInputs(spark, data_dir)
    return cost_centers.suggest_cost_centers(inputs.expenses_raw, inputs.areas)


def score_unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all expenses for audit by an anomaly score over area, vendor, type, approver, date and amount."""
    return unusual.score_unusual_expenses(QueryInputs(spark, data_dir).spread_expenses)


def detect_misread_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silently misparsed month-first dates and decimal commas, and suggest the intended values."""
    return misreads.detect_misread_values(QueryInputs(spark, data_dir).expenses_raw)


def predict_expense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each unclassified or holdout expense. Save and log the holdout accuracy."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "models")
    output_cols = [
        "expense_id",
        "vendor",
        "amount_raw",
        "expense_type",
        "row_role",
        "predicted_type",
        "confidence",
    ]
    classified = expense_types.classify_expenses(
        inputs.spread(EXPENSES_RAW, inputs.expenses_raw)
    )
    predictions = namespace.replace(
        "expense_type_predictions", classified.select(*output_cols, "baseline_type")
    )
    _report(
        namespace, "expense_type_accuracy", expense_types.holdout_accuracy(predictions)
    )
    return predictions.select(output_cols)


def forecast_fourth_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's Q4 spend as of September. Save and log the mean absolute error."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "models")
    forecasts = namespace.replace(
        "forecasts", year_end.forecast_fourth_quarter(inputs.expenses, inputs.budget)
    )
    _report(namespace, "forecast_error", year_end.compute_forecast_mae(forecasts))
    return forecasts


def predict_overspend_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area's probability of ending the quarter over budget as of November. Save and log the ROC AUC."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.fresh(spark, "models")
    risks = namespace.replace(
        "overspend_risks",
        year_end.predict_overspend_risk(inputs.expenses, inputs.budget),
    )
    _report(namespace, "risk_ranking_quality", year_end.compute_roc_auc(risks))
    return risks


def area_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into six peer groups by expense mix. Save each group's size and mean mix."""
    inputs = QueryInputs(spark, data_dir)
    members, mean_mixes = peer_groups.area_peer_groups(
        fill_labels(inputs.expenses_raw), inputs.areas
    )
    Namespace.fresh(spark, "models").replace("peer_group_mixes", mean_mixes)
    return members


def _report(namespace: Namespace, name: str, metrics: DataFrame) -> None:
    for row in namespace.replace(name, metrics).collect():
        log.info("%s: %s", name, row.asDict())
