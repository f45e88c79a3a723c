"""Score documents for toxicity with a convolutional classifier, and filter them with per-language thresholds.

Only training uses a sample. Scoring reads every text in full, and calibration uses every labelled document.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm import convnet
from spendlens.llm.rows import (
    ROW_KEY,
    AliasedFrame,
    document_rows,
    columns_by_name,
    text_or_empty,
)
from spendlens.llm.words import iter_values
from spendlens.plans.lookups import fits_broadcast, join_lookup
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

# Calibrated thresholds are multiples of 1 / _STEPS.
_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings.

    The training sample is capped at ``max_sample_rows`` labelled texts and ``max_sample_bytes`` in total,
    with ``toxic_share`` of each limit reserved for toxic texts. A language with fewer than
    ``min_calibration_rows`` labelled documents in either class uses ``default_threshold``.
    """

    max_sample_rows: int = 20_000
    max_sample_bytes: int = 24 * 2**20
    toxic_share: float = 0.25
    default_threshold: float = 0.3
    min_calibration_rows: int = 20
    network: convnet.NetworkSettings = field(default_factory=convnet.NetworkSettings)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its ``lang, threshold`` lookup table."""

    network: convnet.Network
    thresholds: Measured
    default_threshold: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``id_col`` and ``toxic``, 0 or 1).

    Labels with a null or unknown id, or an invalid value, are ignored. An id with conflicting labels
    is treated as toxic. Texts are deduplicated for training. Unless both classes have labelled
    documents, the model scores everything 0 and rejects nothing.
    """
    valid_labels = materialize_with_stats(
        labels.select(
            F.col(id_col).alias("doc_id"), F.col("toxic").try_cast("int").alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(id_col, text_or_empty(text_col), lang_col).toDF(
        "doc_id", "text", "lang"
    )
    if fits_broadcast(valid_labels):
        # Avoid hashing and scoring unlabelled documents. Labels too large to broadcast are joined later, to narrow rows.
        texts = texts.join(F.broadcast(valid_labels.frame), "doc_id", "left_semi")
    sample = _sample_training_data(
        document_rows(texts, "doc_id", "text").frame, valid_labels, settings
    )
    network = convnet.train(*_collect_sample(sample), settings.network)
    scored = materialize(
        texts.select("doc_id", "lang", _score(texts, network).alias("score"))
    )
    thresholds = calibrate_thresholds(
        join_lookup(scored, valid_labels, ["doc_id"], "inner"), settings
    )
    return ToxicityModel(
        network, materialize_with_stats(thresholds), settings.default_threshold
    )


def flag_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``score`` (0 to 1), the language's ``threshold``, and ``rejected`` (``score >= threshold``) to ``docs``.

    The score depends only on the full text; null is treated as empty. A null or unknown language
    uses the default threshold. All rows are returned, and other columns pass through unless their
    names collide with an output column.
    """
    aliased = AliasedFrame(docs, text=text_or_empty(text_col), lang=F.col(lang_col))
    return aliased.restore(
        _with_predictions(aliased.frame, model),
        columns_by_name("score", "threshold", "rejected"),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Drop the rows that ``flag_toxic`` rejects and return the rest unchanged."""
    aliased = AliasedFrame(docs, text=text_or_empty(text_col), lang=F.col(lang_col))
    return aliased.restore(
        _with_predictions(aliased.frame, model).filter(~F.col("rejected"))
    )


def calibrate_thresholds(
    scored: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Per ``lang``, select the ``score`` threshold with the best F1 for ``label``, closest to the default on ties."""
    step = F.least(F.floor(F.col("score") * _STEPS), F.lit(_STEPS - 1)).alias("step")
    histogram = scored.groupBy("lang", step).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    # A document is rejected by every threshold at or below its step, so step 0 holds the language's totals.
    rejected_counts = (
        histogram.filter(F.col("lang").isNotNull())
        .withColumn("step", F.explode(F.sequence(F.lit(0), "step")))
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows"))
        .withColumns(
            {
                f"all_{name}": F.max(name).over(Window.partitionBy("lang"))
                for name in ("toxic", "rows")
            }
        )
    )
    has_min_rows = (
        F.least("all_toxic", F.col("all_rows") - F.col("all_toxic"))
        >= settings.min_calibration_rows
    )
    f1 = 2 * F.col("toxic") / (F.col("rows") + F.col("all_toxic"))
    threshold = (F.col("step") / _STEPS).alias("threshold")
    best = F.max(
        F.struct(f1, -F.abs(threshold - settings.default_threshold), threshold)
    )
    return (
        rejected_counts.filter(has_min_rows & (F.col("step") > 0))
        .groupBy("lang")
        .agg(best["threshold"].alias("threshold"))
    )


def _with_predictions(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return (
        join_lookup(docs, model.thresholds, ["lang"])
        .withColumn(
            "threshold", F.coalesce("threshold", F.lit(model.default_threshold))
        )
        .withColumn("score", _score(docs, model.network))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _score(docs: DataFrame, network: convnet.Network) -> Column:
    # A plain broadcast would pickle the network's class by reference, and executors may not be able to import it.
    network_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(network)
    )

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            cloudpickle.loads(network_broadcast.value).probabilities(iter_values(texts))
        )

    return F.arrow_udf(score, "double")(F.col("text").cast("binary"))


def _sample_training_data(
    docs: DataFrame, labels: Measured, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``label`` and full ``text`` within the size limits, which are applied before any text is shuffled."""
    sizes = materialize(
        docs.select("doc_id", *ROW_KEY, F.octet_length("text").alias("bytes"))
    )
    candidates = (
        join_lookup(sizes, labels, ["doc_id"], "inner")
        .groupBy("text_hash", "bytes")
        .agg(F.max("label").alias("label"), F.min("id_hash").alias("id_hash"))
    )
    candidates = materialize(candidates.select(*ROW_KEY, "label", "bytes"))
    sample_key = F.xxhash64("text_hash", F.lit(settings.network.seed))
    sampled_rows = []
    for label, fraction in enumerate((1 - settings.toxic_share, settings.toxic_share)):
        remaining_bytes = fraction * settings.max_sample_bytes
        class_sample = (
            candidates.filter(F.col("label") == label)
            .orderBy(sample_key)
            .limit(int(fraction * settings.max_sample_rows))
        )
        for *row, size in class_sample.collect():
            if size <= remaining_bytes:
                sampled_rows.append(dict(zip([*ROW_KEY, "label"], row)))
                remaining_bytes -= size
    schema = pa.schema({name: pa.int64() for name in [*ROW_KEY, "label"]})
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    sample = docs.join(F.broadcast(sampled_labels), ROW_KEY).select(
        "text_hash", "label", F.col("text").cast("binary")
    )
    return sample.distinct()


def _collect_sample(sample: DataFrame) -> tuple[Iterator[bytes], list[int]]:
    """Collect texts and labels in a deterministic order. Each text is released from memory once consumed."""
    rows = deque(sorted(sample.toLocalIterator()))
    return (rows.popleft().text for _ in range(len(rows))), [row.label for row in rows]
