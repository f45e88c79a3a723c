import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import decontamination, queries
from spendlens.llm.decontamination import drop_contaminated, flag_contaminated
from spendlens.llm.recipe import read_table
from spendlens.llm.tiling import greedy_tiles
from spendlens.llm.words import splitmix64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)

CLAUSES = [generate_text(5, seed) for seed in range(100, 104)]
BENCHMARK_ITEM = ", ".join(CLAUSES) + "."


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def match_at(pattern_start: int, text_start: int) -> tuple:
        length = next(
            n
            for n, (a, b) in enumerate(zip(pattern[pattern_start:], text[text_start:]))
            if a != b
        )
        return -length, pattern_start, text_start

    while True:
        neg_length, pattern_start, text_start = min(
            match_at(i, j) for i in range(len(pattern)) for j in range(len(text))
        )
        if -neg_length < min_match:
            return tiles
        (
            pattern[pattern_start : pattern_start - neg_length],
            text[text_start : text_start - neg_length],
        ) = ["used here"] * -neg_length, ["used there"] * -neg_length
        tiles.append((pattern_start, text_start, -neg_length))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(pattern, text, min_match):
    token_hashes = [
        splitmix64(np.array(tokens, np.uint64)) for tokens in (pattern, text)
    ]
    assert greedy_tiles(*token_hashes, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_flags_reordered_and_reformatted_passages(spark):
    rows = [
        (1, f"{generate_text(50, 1)} {BENCHMARK_ITEM} {generate_text(50, 2)}"),
        (2, f" {generate_text(9, 3)}\n".join(reversed(CLAUSES)).upper()),
        (3, " ".join(BENCHMARK_ITEM.split()[:12])),
        (4, " ".join(BENCHMARK_ITEM.split()[:11])),
        (5, " ".join([CLAUSES[0]] * 10)),
        (6, " ".join(reversed(BENCHMARK_ITEM.split()))),
        (7, f"{generate_text(100_000, 4)} {BENCHMARK_ITEM}"),
    ]
    results = flag_contaminated(
        make_documents(spark, rows),
        make_benchmark(spark, [(9, BENCHMARK_ITEM), (8, generate_text(30, 5))]),
    ).collect()
    contaminated = {
        row.doc_id: (row.item_id, row.coverage) for row in results if row.contaminated
    }
    assert contaminated == {1: (9, 1), 2: (9, 1), 3: (9, 0.6), 7: (9, 1)}
    assert {
        (row.n_items, row.item_id, row.coverage)
        for row in results
        if not row.contaminated
    } == {(0, None, 0)}
    tiles = {row.doc_id: row.tiles for row in results}
    assert (tiles[2], tiles[7]) == (
        [(0, 42, 5), (5, 28, 5), (10, 14, 5), (15, 0, 5)],
        [(0, 100_000, 20)],
    )


def test_flags_document_containing_entire_benchmark(spark):
    items = [generate_text(20, seed) for seed in range(2000)]
    (result,) = flag_contaminated(
        make_documents(spark, [(1, " ".join(items))]),
        make_benchmark(spark, enumerate(items)),
    ).collect()
    assert (result.n_items, result.item_id, result.coverage) == (2000, 0, 1)


@pytest.mark.parametrize("filter_bits", [range(16, 23), range(1)])
def test_join_finds_all_pairs_even_with_saturated_filter(
    spark, large_plan, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_FILTER_CELL_BITS", filter_bits)
    rng = random.Random(0)
    texts, items = (
        [rng.choices("abcd", k=rng.randint(0, max_words)) for _ in range(30)]
        for max_words in (30, 20)
    )
    coverages = [
        [
            sum(tile[2] for tile in reference_tiles(item, text, 3)) / len(item)
            for item in items
            if item
        ]
        for text in texts
    ]
    above_threshold = [
        [coverage for coverage in doc_coverages if coverage >= 0.7]
        for doc_coverages in coverages
    ]
    doc_rows, benchmark_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    results = (
        flag_contaminated(
            make_documents(spark, doc_rows),
            make_benchmark(spark, benchmark_rows),
            3,
            0.7,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_items, row.coverage) for row in results] == [
        (len(doc_coverages), max(doc_coverages, default=0))
        for doc_coverages in above_threshold
    ]
    assert any(above_threshold) and not all(above_threshold)


def test_handles_edge_cases_and_clashing_columns_in_both_inputs(spark):
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, BENCHMARK_ITEM),
                (904, BENCHMARK_ITEM),
                (904, BENCHMARK_ITEM),
            ],
        )
    )
    benchmark_df = with_clashing_columns(
        make_benchmark(
            spark,
            [
                (None, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (1, None),
                (2, ""),
                (3, "twice"),
            ],
        )
    )
    results = flag_contaminated(
        docs_df.withColumn("item_id", docs_df.text), benchmark_df
    ).collect()
    assert_columns_preserved(results)
    assert [
        (row.text, row.n_items, row.item_id) for row in results if row.contaminated
    ] == [(BENCHMARK_ITEM, 1, None)] * 3
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    docs = read_table(spark, data_dir, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    report = queries.benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id for row in report if row.contaminated} == expected_ids
    assert expected_ids
