"""Tests for toxicity filtering. Synthetic nonsense words stand in for toxic terms."""

import random
from dataclasses import replace

import numpy as np
import pytest

from spendlens.llm import convnet, queries, toxicity
from spendlens.llm.recipe import read_table
from spendlens.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    drop_toxic,
    fit,
    flag_toxic,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)

NETWORK_SETTINGS = convnet.NetworkSettings(steps=150)
SETTINGS = ToxicitySettings(network=NETWORK_SETTINGS)
VOCABULARY = generate_text(300, 0).split()


def generate_comment(seed: int, toxic_term: str = "", words: int = 40) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=words)
    tokens.insert(rng.randrange(words), toxic_term)
    return " ".join(tokens)


def make_labelled_docs(spark, num_docs: int = 200):
    toxic_terms = [
        f"zorquz{'xyz'[n % 3]}" if n % 4 == 0 else "" for n in range(num_docs)
    ]
    docs = make_documents(
        spark,
        [(n, generate_comment(n, term), "en") for n, term in enumerate(toxic_terms)],
        "lang",
    )
    return docs, make_labels_df(
        spark, [(n, int(bool(term))) for n, term in enumerate(toxic_terms)]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic long")


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs(spark)
    docs = docs.union(make_documents(spark, EDGE_CASE_ROWS, "lang"))
    labels = labels.union(
        make_labels_df(
            spark, [(None, 1), (1, None), (2, 7), (4, 0), (901, 0), (904, 0), (5000, 1)]
        )
    )
    return fit(with_clashing_columns(docs), with_clashing_columns(labels), SETTINGS)


def test_flags_unseen_inflection_and_toxic_term_in_long_text(spark, model):
    long_text = generate_comment(1000, words=100_000)
    rows = [
        (1, generate_comment(1001, "ZORQUZIST!")),
        (2, generate_comment(1002)),
        (3, f"{long_text} zorquzx"),
        (4, long_text),
    ]
    scored_rows = flag_toxic(make_documents(spark, rows, "lang"), model).collect()
    assert {row.doc_id for row in scored_rows if row.rejected} == {1, 3}


def test_handles_edge_cases_and_column_collisions(spark, model, large_plan):
    toxic_text = generate_comment(1003, "zorquzy")
    docs = with_clashing_columns(
        make_documents(
            spark,
            [*EDGE_CASE_ROWS, (None, toxic_text, "en"), (904, toxic_text, "xx")],
            "lang",
        )
    )
    scored_rows = flag_toxic(docs.withColumn("score", docs.text), model).collect()
    assert_columns_preserved(scored_rows)
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.text == toxic_text)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.text == toxic_text}) == 1
    assert {row.threshold for row in scored_rows if row.lang != "en"} == {0.3}
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS),
    )
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_scores_are_independent_of_batch_composition(model):
    texts = [
        generate_comment(seed, "zorq", words=1 + seed).encode() for seed in range(300)
    ]
    assert (
        list(model.network.probabilities(texts))
        == list(model.network.probabilities(texts[::-1]))[::-1]
    )


@pytest.mark.parametrize("known", [[], [(0, 1), (4, 1)]])
def test_rejects_nothing_when_training_data_lacks_a_class(spark, known):
    docs, _ = make_labelled_docs(spark, 8)
    scored_rows = flag_toxic(
        docs, fit(docs, make_labels_df(spark, known), SETTINGS)
    ).collect()
    assert {(row.score, row.rejected) for row in scored_rows} == {(0, False)}


def test_training_sample_respects_limits_and_ignores_partitioning(
    spark, monkeypatch, large_plan
):
    samples, original_train = [], convnet.train

    def train_spy(texts, labels, settings):
        samples.append(list(texts))
        return original_train(samples[-1], labels, settings)

    monkeypatch.setattr(toxicity.convnet, "train", train_spy)
    docs, labels = make_labelled_docs(spark)
    for input_df in (docs, docs.union(docs).repartition(5)):
        fit(
            input_df,
            labels,
            replace(SETTINGS, max_sample_rows=60, max_sample_bytes=10_000),
        )
    assert samples[0] == samples[1]
    assert len(samples[0]) <= 60 and 9000 < sum(map(len, samples[0])) <= 10_000


def test_calibrates_threshold_per_language(spark):
    scores = {
        "de": (0.555, 0.9),
        "en": (0.1, 0.9),
        "fr": (0.02, 0.125),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 20 + [("rare", 0.9, 1)]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert dict(thresholds.collect()) == {"de": 0.56, "en": 0.3, "fr": 0.12}


def test_wide_filters_learn_word_order():
    texts = [
        generate_comment(seed, ("blorp vex", "vex blorp")[seed % 2], words=3).encode()
        for seed in range(600)
    ]
    labels = np.arange(600) % 2
    network = convnet.train(texts[:500], labels[:500], convnet.NetworkSettings())
    assert ((network.probabilities(texts[500:]) > 0.5) == labels[500:]).mean() > 0.95


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    report = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        report.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert predicted[actual == 1].mean() > 0.85
    assert predicted[actual == 0].mean() < 0.02
