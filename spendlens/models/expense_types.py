"""Predict the type of unclassified expenses with naive Bayes over vendor, cost center and amount.

A label's score is its relative frequency among the vendor's expenses, multiplied by likelihood factors
for the cost center and amount bucket. Every training label is scored, and the highest is predicted.

The model is one sparse table of label counts per feature, joined to the input. It grows with the
number of vendors and cost centers, but unlike a coefficient matrix it never has to fit on one machine.
Scores are computed from the joined values in numpy, a bounded block of rows at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import is_blank
from spendlens.operators.cleaning import parse_money
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookups
from spendlens.plans.shapes import nested_literal
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

# Labelled rows whose id is a multiple of this are held out from training for evaluation.
HOLDOUT_EVERY = 5

# Candidate pseudo-counts for smoothing a vendor's counts towards its trade's label distribution. None means
# predict the vendor's most frequent label. The value is tuned on a 20% validation split of the training rows.
VENDOR_SMOOTHINGS = (100.0, 10.0, 1.0, 0.01, None)

# Pseudo-counts for smoothing the other features' counts towards the label priors.
_SMOOTHING = {"trade": 5, "place": 20, "band": 50}

# Approximate number of (row, label) pairs that a task scores at once.
_WEIGHTS_PER_BLOCK = 2**16


@dataclass(frozen=True)
class TypeModel:
    """A naive Bayes model: label ``priors``, most frequent first, and one lookup table per feature in ``evidence``.

    For each feature value, a table stores only the observed ``labels``, as indices into ``priors``, and their
    ``figures``: counts for vendors, otherwise likelihood factors above 1. The vendor and trade tables also store
    the number of training ``rows``, and the vendor table stores the most frequent label as ``favourite``.
    """

    priors: dict[str, float]
    evidence: dict[str, Measured]
    vendor_smoothing: float | None = None


def classify_expenses(raw: DataFrame) -> DataFrame:
    """Train on the labelled rows outside the holdout set, then ``predict`` the rest and tag each with ``row_role``."""
    is_labelled = F.isnotnull("expense_type")
    is_training = is_labelled & (F.col("expense_id") % HOLDOUT_EVERY != 0)
    inference_rows = raw.filter(~is_training).withColumn(
        "row_role", F.when(is_labelled, "holdout").otherwise("unlabelled")
    )
    return predict(train(raw.filter(is_training)), inference_rows)


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline accuracy on the holdout set."""
    return predictions.filter(F.col("row_role") == "holdout").agg(
        F.count("*").alias("holdout_rows"),
        F.avg((F.col("predicted_type") == F.col("expense_type")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("baseline_type") == F.col("expense_type")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def train(labelled: DataFrame) -> TypeModel:
    """Train on labelled raw expenses, tuning the vendor smoothing on a validation split."""
    validates = F.pmod(F.xxhash64("expense_id"), F.lit(5)) == 0
    counts = materialize(_label_counts(labelled, validates))
    model, smoothing = run_concurrently(
        labelled.sparkSession,
        lambda: _build_model(counts, "all_rows"),
        lambda: _tune_smoothing(
            _build_model(counts, "trial_rows"), labelled.filter(validates)
        ),
    )
    return replace(model, vendor_smoothing=smoothing)


def predict(model: TypeModel, raw: DataFrame) -> DataFrame:
    """Add ``predicted_type``, its ``confidence``, and the vendor's most frequent label as ``baseline_type``.

    A row's own label is never read. All three columns are null if the model had no training rows.
    """
    if not model.priors:
        null_label = F.lit(None).cast("string")
        return raw.withColumns(
            {
                "predicted_type": null_label,
                "confidence": F.lit(None).cast("double"),
                "baseline_type": null_label,
            }
        )
    predictions = _predictions_by_smoothing(model, [model.vendor_smoothing, None])
    (label, confidence), (baseline, _) = (
        predictions[model.vendor_smoothing],
        predictions[None],
    )
    return _join_feature_tables(model, raw).select(
        *raw.columns,
        label.alias("predicted_type"),
        confidence.alias("confidence"),
        baseline.alias("baseline_type"),
    )


def _features() -> dict[str, Column]:
    cost_center = F.col("cost_center")
    return {
        # The first word of a vendor name may indicate its trade, which generalises to unseen and misspelt vendors.
        "trade": F.lower(F.substring_index(F.trim("vendor"), " ", 1)),
        "vendor": F.col("vendor"),
        "place": F.when(is_blank(cost_center), F.col("area_id")).otherwise(cost_center),
        "band": F.floor(2 * F.log1p(F.abs("amount"))).cast("string"),
    }


def _label_counts(labelled: DataFrame, validates: Column) -> DataFrame:
    """Count rows per feature, value and label: in total (``all_rows``) and excluding validation (``trial_rows``)."""
    features = _features()
    return (
        parse_money(labelled)
        .withColumns(
            {"label": F.col("expense_type"), "validates": validates, **features}
        )
        .unpivot(["label", "validates"], list(features), "feature", "value")
        .groupBy("feature", "value", "label")
        .agg(
            F.count("*").alias("all_rows"),
            F.count_if(~F.col("validates")).alias("trial_rows"),
        )
    )


def _build_model(counts: DataFrame, count_col: str) -> TypeModel:
    counts = counts.withColumnRenamed(count_col, "count").filter(F.col("count") > 0)
    label_totals = (
        counts.filter(F.col("feature") == "band")
        .groupBy("label")
        .sum("count")
        .collect()
    )
    total_rows = sum(count for _, count in label_totals)
    priors = {
        label: count / total_rows
        for label, count in sorted(label_totals, key=lambda row: (-row[1], row[0]))
    }
    tables = run_concurrently(
        counts.sparkSession,
        *[partial(_build_feature_table, counts, name, priors) for name in _features()],
    )
    return TypeModel(priors, dict(zip(_features(), tables)))


def _build_feature_table(
    counts: DataFrame, feature: str, priors: dict[str, float]
) -> Measured:
    label = F.col("label")
    count = F.col("count")
    position = F.col("position")
    prior = nested_literal(list(priors.values()), "array<double>")[position]
    weight = (
        count.cast("double")
        if feature == "vendor"
        else 1 + count / (_SMOOTHING[feature] * prior)
    )
    row_count = F.sum(count).alias(f"_{feature}_rows")
    top_label = F.min_by(label, F.struct(-count, label)).alias(f"_{feature}_favourite")
    extra_aggs = {"vendor": [row_count, top_label], "trade": [row_count]}.get(
        feature, []
    )
    return materialize_with_stats(
        counts.filter((F.col("feature") == feature) & F.isnotnull("value"))
        .withColumn(
            "position", F.array_position(_labels(priors), label).cast("int") - 1
        )
        .groupBy(F.col("value").alias(f"_{feature}_value"))
        .agg(
            F.collect_list(F.struct(position, weight.alias("figure"))).alias("seen"),
            *extra_aggs,
        )
        .withColumns(
            {
                f"_{feature}_labels": F.col("seen.position"),
                f"_{feature}_figures": F.col("seen.figure"),
            }
        )
        .drop("seen")
    )


def _tune_smoothing(trial_model: TypeModel, validation: DataFrame) -> float | None:
    if not trial_model.priors:
        return None
    predictions = _predictions_by_smoothing(trial_model, VENDOR_SMOOTHINGS)
    correct_counts = [
        F.count_if(label == F.col("expense_type"))
        for label, _ in map(predictions.get, VENDOR_SMOOTHINGS)
    ]
    scores = list(
        _join_feature_tables(trial_model, validation).agg(*correct_counts).first()
    )
    return VENDOR_SMOOTHINGS[scores.index(max(scores))]


def _join_feature_tables(model: TypeModel, raw: DataFrame) -> DataFrame:
    features = parse_money(raw).withColumns(
        {f"_{name}_value": value for name, value in _features().items()}
    )
    return join_lookups(
        features,
        [(table, [f"_{name}_value"]) for name, table in model.evidence.items()],
    )


def _predictions_by_smoothing(
    model: TypeModel, vendor_smoothings: Sequence[float | None]
) -> dict[float | None, tuple[Column, Column]]:
    """Map each smoothing value to label and confidence columns over the output of ``_join_feature_tables``."""
    top_label, top_prior = next(iter(model.priors.items()))
    baseline_label = F.coalesce("_vendor_favourite", F.lit(top_label))
    baseline_confidence = F.coalesce(
        F.array_max("_vendor_figures") / (F.col("_vendor_rows") + 1), F.lit(top_prior)
    )
    predictions = {None: (baseline_label, baseline_confidence)}
    if smoothings := [
        smoothing for smoothing in vendor_smoothings if smoothing is not None
    ]:
        argmax = _argmax_labels(np.array(list(model.priors.values())), smoothings)
        for i, smoothing in enumerate(smoothings):
            predictions[smoothing] = (
                _labels(model.priors)[argmax[f"label_{i}"]],
                argmax[f"share_{i}"],
            )
    return predictions


def _argmax_labels(priors: np.ndarray, vendor_smoothings: Sequence[float]) -> Column:
    """Return a struct with the top label's index (``label_n``) and posterior (``share_n``) for the n-th smoothing.

    Ties resolve to the first label. Uses an Arrow UDF because Spark's higher-order array functions are
    interpreted, which is too slow for scoring every label of every row.
    """
    dtypes = {"label": "bigint", "share": "double"}
    fields = {
        f"{name}_{i}": dtype
        for i in range(len(vendor_smoothings))
        for name, dtype in dtypes.items()
    }
    block_rows = max(_WEIGHTS_PER_BLOCK // len(priors), 1)
    trade_smoothing = _SMOOTHING["trade"]

    def to_dense(labels: pa.Array, values: pa.Array, fill_value: float) -> np.ndarray:
        matrix = np.full((len(labels), len(priors)), fill_value)
        rows = np.repeat(
            np.arange(len(labels)), labels.value_lengths().fill_null(0).to_numpy()
        )
        matrix[rows, labels.flatten().to_numpy()] = values.flatten().to_numpy()
        return matrix

    def score_block(trade_rows: pa.Array, *features: pa.Array) -> pa.Array:
        vendor, trade, place, band = map(
            to_dense, features[::2], features[1::2], (0.0, 1.0, 1.0, 1.0)
        )
        likelihood = place * band
        trade_probs = (
            priors
            * trade
            * trade_smoothing
            / (trade_rows.fill_null(0).to_numpy()[:, None] + trade_smoothing)
        )
        vendor_scores = vendor * likelihood
        trade_scores = trade_probs * likelihood
        columns = []
        for smoothing in vendor_smoothings:
            scores = vendor_scores + smoothing * trade_scores
            # cumsum adds in label order, so floating-point results do not depend on the block shape.
            columns += [
                scores.argmax(axis=1),
                scores.max(axis=1) / scores.cumsum(axis=1)[:, -1],
            ]
        return pa.StructArray.from_arrays(columns, list(fields))

    def score_batch(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(len(columns[0]), 1), block_rows)
        return pa.concat_arrays(
            [
                score_block(*[column.slice(start, block_rows) for column in columns])
                for start in starts
            ]
        )

    feature_cols = [
        f"_{name}_{suffix}"
        for name in ("vendor", "trade", "place", "band")
        for suffix in ("labels", "figures")
    ]
    return F.arrow_udf(
        score_batch, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )("_trade_rows", *feature_cols)


def _labels(priors: dict[str, float]) -> Column:
    return nested_literal(list(priors), "array<string>")
