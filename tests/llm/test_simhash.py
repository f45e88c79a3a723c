import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import queries
from spendlens.llm.recipe import read_table
from spendlens.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "One",
        "a B\x0bc",
        "a b c d e",
        "É é\x1cx y z",
        "a b c d " * 9,
        generate_text(30_000, 1),
        "a" + " " * 10**5 + "b",
    ]
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    for text, value in docs.select("text", fingerprint(F.col("text"))).collect():
        assert value % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(4, 2), (4, 3), (4, 5), (1, 3), (7, 4)]
)
def test_hamming_edge_components_match_brute_force(
    spark, many_partitions, max_distance, segments
):
    rng = random.Random(segments)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        values.append(
            rng.choice([values[0], rng.choice(values)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, max_distance, segments, block_size=8
    ).collect()
    assert reference_component_ids(signed_values, edges) == reference_component_ids(
        signed_values,
        find_near_duplicate_pairs(
            dict(zip(signed_values, signed_values)), max_distance
        ),
    )


def test_larger_corpora_use_fewer_segments():
    assert [choose_segment_count(count, 4) for count in (0, 10**6, 10**11)] == [3, 3, 2]


def test_keeps_one_row_per_near_duplicate_group(spark, large_plan):
    text = generate_text(3000, 1)
    other_text = generate_text(3000, 2)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (5, text.upper()),
        (5, text),
        (3, other_text),
        (7, f"{text} more"),
        (7, generate_text(50, 3)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + [(n, other_text) for n in range(10, 60)])
    )
    groups = Counter(
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    )
    assert groups == Counter(
        [
            (901, 901),
            (902, 901),
            (903, 901),
            (None, None),
            (904, 904),
            (904, 904),
            (None, 5),
            (5, 5),
            (5, 5),
            (7, 5),
            (7, 7),
        ]
        + [(n, 3) for n in (3, *range(10, 60))]
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert_columns_preserved(deduplicated_rows)
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [901, None, 904, 5, 3, 7]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    component_ids = reference_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, data_dir).collect())
    ) == sorted(expected)
