import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import queries, suffixes
from spendlens.llm.recipe import read_table
from spendlens.llm.suffix_dedup import drop_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def reference_dedup(rows, length: int) -> Counter:
    """Return a multiset of ``(doc_id, removed_spans, kept_bytes)`` by counting every window of ``length`` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    results = Counter()
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def to_result_multiset(rows) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), max_size=60)
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = suffixes.multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, 20_000), (14, 40_000), (1, 10**6)]
)
def test_many_small_buckets_match_brute_force(spark, monkeypatch, length, bucket_bytes):
    monkeypatch.setattr(suffixes, "_BYTES_PER_BLOCK", 500)
    monkeypatch.setattr(suffixes, "_ROWS_PER_STEP", 8)
    rng = random.Random(length)
    source = "".join(rng.choices("ab\0é", k=3000))

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(100, 220)] + "".join(
            rng.choices("ab\0é", k=rng.randint(0, 60))
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 4))))
        for doc_id in range(40)
    ]
    deduplicated_df = drop_repeated_strings(
        make_documents(spark, rows), length, bucket_bytes
    )
    assert to_result_multiset(deduplicated_df.collect()) == reference_dedup(
        rows, length
    )


def test_deduplicates_common_passage_across_buckets(spark, large_plan):
    passage = generate_text(60, 0)
    rows = [
        (n, f"{generate_text(n % 20, n)}{passage}{generate_text(n % 7, -n - 1000)}")
        for n in range(1, 300)
    ]
    deduplicated_df = drop_repeated_strings(
        make_documents(spark, rows), bucket_bytes=50_000
    )
    assert to_result_multiset(deduplicated_df.collect()) == reference_dedup(rows, 200)


def test_handles_edge_cases_boundary_lengths_and_periodic_or_long_texts(spark):
    at_threshold, below_threshold, split_text, duplicate_text = (
        generate_text(100, seed)[:size]
        for seed, size in enumerate((200, 199, 300, 250))
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{at_threshold}>"),
        (2, f"{generate_text(30_000, 9)}[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
    ]
    rows += [
        (5, split_text),
        (6, split_text[:150]),
        (7, split_text[150:]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "abc" * 100_000),
    ]
    rows += [
        (None, duplicate_text),
        (None, duplicate_text),
        (11, f"{duplicate_text}é"),
        (11, f"{duplicate_text}è"),
    ]
    actual = drop_repeated_strings(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert_columns_preserved(actual)
    assert to_result_multiset(actual) == reference_dedup(rows, 200)
    assert [by_id[doc_id].n_removed for doc_id in (1, 3, 5, 8, 9, 10)] == [
        200,
        0,
        0,
        0,
        201,
        300_000,
    ]
    assert (
        by_id[1].text,
        by_id[901].text,
        by_id[11].text,
        len(by_id[11].kept_bytes),
    ) == ("<>", "", "", 1)


def test_handles_empty_input(spark):
    assert drop_repeated_strings(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_dedup(texts.items(), 200)
    ]
    assert sorted(
        map(tuple, queries.substring_dedup(spark, data_dir).collect())
    ) == sorted(expected)
