import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendlens.llm.mixing import (
    Level,
    Mixture,
    compute_leaf_budgets,
    sample_mixture,
    sample_mixture_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
)

MIXTURE_LEVELS = ("domain", "lang", "source")


def make_corpus(spark, doc_specs):
    """Create one document for each ``(path, num_words)`` pair."""
    return make_documents(
        spark,
        [
            (doc_id, "word " * num_words, *path.split("/"))
            for doc_id, (path, num_words) in enumerate(doc_specs)
        ],
        *MIXTURE_LEVELS,
    )


def collect_leaf_budgets(docs_df, mixture) -> dict:
    return {
        "/".join(row[:3]): row.budget
        for row in compute_leaf_budgets(docs_df, mixture).collect()
    }


def make_uniform_mixture(total_tokens: int, **options) -> Mixture:
    return Mixture(
        {name: Level(name) for name in MIXTURE_LEVELS}, total_tokens, **options
    )


def test_weights_multiply_across_levels(spark):
    docs_df = make_corpus(
        spark,
        [
            ("web/en/a", 900),
            ("web/en/b", 8100),
            ("web/de/a", 900),
            ("law/en/c", 900),
            ("law/de/c", 900),
            ("ads/en/d", 9),
        ],
    )
    levels = {
        "domain": Level("domain", {"web": 3, "law": 1}, default=0),
        "lang": Level("lang", {"en": 2, "law/en": 1}),
        "source": Level("source", size_exponent=0.5),
    }
    expected = {
        "web/en/a": 100,
        "web/en/b": 300,
        "web/de/a": 200,
        "law/en/c": 100,
        "law/de/c": 100,
        "ads/en/d": 0,
    }
    assert collect_leaf_budgets(docs_df, Mixture(levels, 800)) == expected


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    docs_df = make_corpus(
        spark,
        [("web/en/a", 10), ("web/en/b", 120), ("web/de/a", 400), ("law/en/c", 5000)],
    )
    paths = ["web/en/a", "web/en/b", "web/de/a", "law/en/c"]
    for total_tokens, expected in {
        400: [10, 90, 100, 200],
        800: [10, 120, 270, 400],
        2000: [10, 120, 400, 1470],
    }.items():
        assert collect_leaf_budgets(
            docs_df, make_uniform_mixture(total_tokens)
        ) == dict(zip(paths, expected))
    assert collect_leaf_budgets(
        docs_df, make_uniform_mixture(10**6, max_epochs=1.5)
    ) == dict(zip(paths, [15, 180, 600, 7500]))


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, large_plan):
    rng = random.Random(1)
    paths = ["web/en/hot"] * 40 + [
        "web/en/b",
        "web/de/b",
        "web/de/c",
        "law/en/d",
        "law/fr/e",
    ]
    doc_specs = [(rng.choice(paths), rng.randint(1, 9)) for _ in range(9000)]
    docs_df = make_corpus(spark, doc_specs)
    mixture = make_uniform_mixture(20_011, max_epochs=3.5, seed=5)
    sort_key_cols = [
        F.xxhash64(F.lit(5), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    candidates_by_leaf = defaultdict(list)
    for doc_id, *sort_keys in docs_df.select("doc_id", *sort_key_cols).collect():
        candidates_by_leaf[doc_specs[doc_id][0]] += [
            (epoch, sort_key, doc_id) for epoch, sort_key in enumerate(sort_keys)
        ]

    expected = []
    for path, remaining_tokens in collect_leaf_budgets(docs_df, mixture).items():
        for epoch, _, doc_id in sorted(candidates_by_leaf[path]):
            if remaining_tokens > 0:
                expected.append(
                    (doc_id, epoch, min(remaining_tokens, doc_specs[doc_id][1]))
                )
                remaining_tokens -= doc_specs[doc_id][1]
    sampled_rows = (
        sample_mixture(docs_df.repartition(7), mixture)
        .select("doc_id", "epoch", "tokens_used")
        .collect()
    )
    assert sorted(map(tuple, sampled_rows)) == sorted(expected)
    assert sum(row.tokens_used for row in sampled_rows) == 20_011
    assert {row.epoch for row in sampled_rows} == {0, 1, 2, 3}


def test_handles_edge_cases_long_text_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [*EDGE_CASE_ROWS, (1, "word " * 300_000, "web", None, "a")],
            *MIXTURE_LEVELS,
        )
    )
    mixture = replace(
        make_uniform_mixture(0, max_epochs=2), total_tokens=None, corpus_share=2
    )
    result_df = sample_mixture_rows(docs_df, mixture)
    rows = result_df.collect()
    assert_columns_preserved(rows)
    assert result_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 2, 904: 4}
    assert "Python" not in get_executed_plan(result_df)


def test_duplicate_rows_split_remaining_budget(spark):
    docs_df = make_documents(
        spark, [(1, "text", "web", "en", "a")] * 2, *MIXTURE_LEVELS
    ).withColumn("epoch", F.lit("stale"))
    rows = sample_mixture(docs_df, make_uniform_mixture(7), tokens=F.lit(10)).collect()
    assert [(row.epoch, row.n_tokens, row.tokens_used) for row in rows] == [
        (0, 10, 3)
    ] * 2


def test_handles_empty_input(spark):
    assert (
        sample_mixture(
            make_documents(spark, [], *MIXTURE_LEVELS), make_uniform_mixture(100)
        ).count()
        == 0
    )


def test_rejects_negative_settings():
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError):
        make_uniform_mixture(-1)
