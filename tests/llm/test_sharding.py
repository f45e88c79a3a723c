from collections import Counter, defaultdict

import numpy as np
import pytest

from spendlens.llm import queries
from spendlens.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
)

SHARD_TREE = ShardTree.regular(24)
NUM_KEYS = 48_000


def collect_shard_assignments(spark, *trees: ShardTree) -> list[np.ndarray]:
    shards = spark.range(NUM_KEYS).select(
        *[tree.shard_of("id").alias(f"tree_{n}") for n, tree in enumerate(trees)]
    )
    return [column.to_numpy() for column in shards.toArrow().columns]


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        ("east", "a", 0): 1,
        ("east", "a", 1): 3,
        ("east", "b", 2): 2,
        ("east", "b", 3): 0,
        ("west", "a", 4): 4,
    }
    (shards,) = collect_shard_assignments(spark, ShardTree(weights))
    assert np.bincount(shards) / NUM_KEYS == pytest.approx(
        [0.1, 0.3, 0.2, 0, 0.4], abs=0.01
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    source_shard_counts = {
        ("region-0", "rack-0"): 4,
        ("region-0", "rack-9"): 12,
        ("region-2", "rack-0"): 24,
    }
    before, *rebalanced = collect_shard_assignments(
        spark,
        SHARD_TREE,
        *(SHARD_TREE.with_shard(*location) for location in source_shard_counts),
    )
    for after, num_source_shards in zip(rebalanced, source_shard_counts.values()):
        moved = before != after
        assert set(after[moved]) == {24}
        assert set(before[moved]) == set(range(num_source_shards))
        assert moved.mean() == pytest.approx(
            num_source_shards / 24 / (num_source_shards + 1), rel=0.1
        )


def test_reweighting_rack_moves_rows_only_between_it_and_its_siblings(spark):
    before, drained, doubled = collect_shard_assignments(
        spark,
        SHARD_TREE,
        *(SHARD_TREE.with_weight(("region-0", "rack-0"), w) for w in (0, 8)),
    )
    assert (set(before[before != drained]), set(drained[before != drained])) == (
        set(range(4)),
        set(range(4, 12)),
    )
    assert (set(before[before != doubled]), set(doubled[before != doubled])) == (
        set(range(4, 12)),
        set(range(4)),
    )


def test_splitting_skewed_key_across_tasks_preserves_slots(spark, large_plan):
    docs = make_documents(
        spark, [(None if n % 3 == 0 else n, str(n % 700)) for n in range(3000)]
    )
    unsplit_rows, split_rows = (
        assign_shards(docs, SHARD_TREE, max_cell_rows=limit).collect()
        for limit in (10**6, 100)
    )
    assert_contiguous_slots(split_rows)
    assert Counter(split_rows) == Counter(unsplit_rows)
    assert len({row.shard for row in split_rows if row.doc_id is None}) == 1


def test_duplicate_documents_are_spaced_apart_within_shard(spark):
    rows = assign_shards(
        spark.range(3000).selectExpr("id % 1000 AS doc_id"), ShardTree.regular(3)
    ).collect()
    assert_contiguous_slots(rows)
    shard_sizes = Counter(row.shard for row in rows)
    slots_by_doc = defaultdict(list)
    for row in rows:
        slots_by_doc[row.shard, row.doc_id].append(row.slot)
    assert all(
        np.diff(sorted(slots)).min() >= shard_sizes[shard] // 8
        for (shard, _), slots in slots_by_doc.items()
    )


def test_handles_edge_cases_long_text_and_column_collisions(spark):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, "long " * 10**6)])
    )
    result = assign_shards(
        docs.withColumn("shard", docs.text), SHARD_TREE, max_cell_rows=1
    )
    rows = result.collect()
    assert_columns_preserved(rows)
    assert_contiguous_slots(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert "Python" not in get_executed_plan(result)
    assert assign_shards(docs.limit(0), SHARD_TREE).count() == 0


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, [(n, str(n)) for n in range(100)]), ShardTree.regular(3)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(stored_df.collect()) == sorted(sharded_df.collect())


@pytest.mark.parametrize(
    "weights",
    [{}, {("a", "a", 0): 0}, {("a", "a", 0): -1}, {("a", "a", 0): 1, ("b", "a", 0): 1}],
)
def test_rejects_invalid_shard_trees(weights):
    with pytest.raises(ValueError):
        ShardTree(weights)


def test_report_uses_all_shards_and_moves_rows_only_to_new_shard(spark, data_root):
    rows = queries.shard_placement(spark, str(data_root / "sf0.01")).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
