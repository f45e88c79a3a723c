"""Assign rows to shards by traversing a weighted region/rack/shard tree, using only built-in Spark functions.

Each level uses weighted rendezvous hashing: every child draws an exponential variate, with its weight as the
rate, from a hash of the row key and its name, and the smallest is selected (Weil et al., "CRUSH", 2006). Draws
are independent of sibling weights, so a row only moves into or out of a subtree whose weight has changed.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.rows import AliasedFrame, columns_by_name
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import number_rows
from spendlens.plans.shapes import nested_literal, content_hash, shuffle_partitions
from spendlens.sources.scratch import materialize_with_stats

Path = tuple[str | int, ...]

# Slots are numbered per cell (a hash range within a shard), with about this many cells per shuffle
# partition. Skewed cells with more than ``max_cell_rows`` rows are split across tasks.
_CELLS_PER_PARTITION = 16
_CELL = ["shard", "cell"]

# A shard's rows are distributed round-robin into this many groups, which are then read sequentially.
_INTERLEAVE_GROUPS = 8

_CHILD_SCHEMA = "struct<name: string, weight: double, next: int>"


@dataclass(frozen=True)
class ShardTree:
    """A shard topology with weights keyed by path. Each shard's path is ``(region, rack, shard number)``.

    The weight of a region or rack is the sum of its children's weights, unless set explicitly.
    """

    weights: Mapping[Path, float]
    seed: int = 0

    def __post_init__(self):
        if len(set(self.shards)) < len(self.shards):
            raise ValueError("a shard number may occur only once")
        if min(self.weights.values(), default=0) < 0 or not self._live_paths():
            raise ValueError(
                "no weight may be negative, and some shard must be able to take rows"
            )

    @classmethod
    def regular(
        cls,
        num_shards: int,
        racks_per_region: int = 3,
        shards_per_rack: int = 4,
        seed: int = 0,
    ) -> "ShardTree":
        """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order."""
        locations = (
            divmod(shard // shards_per_rack, racks_per_region)
            for shard in range(num_shards)
        )
        paths = (
            (f"region-{region}", f"rack-{rack}", shard)
            for shard, (region, rack) in enumerate(locations)
        )
        return cls(dict.fromkeys(paths, 1.0), seed)

    @property
    def shards(self) -> list[int]:
        return [path[2] for path in self.weights if len(path) == 3]

    def with_weight(self, path: Path, weight: float) -> "ShardTree":
        """Return a copy with a region, rack or shard reweighted; 0 drains it. Ancestor weights are preserved,
        so rows only move between that node and its siblings."""
        weights = self._all_weights()
        ancestor_weights = {
            path[:depth]: weights[path[:depth]]
            for depth in range(1, len(path))
            if weights[path[:depth]]
        }
        return ShardTree({**self.weights, **ancestor_weights, path: weight}, self.seed)

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a copy with the next shard number added. Rows only move into the new shard: from its rack,
        from its region if the rack is new, or from all shards if the region is also new.
        """
        return self.with_weight((region, rack, max(self.shards) + 1), weight)

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key, which may be null. Computes one draw per sibling at each level."""
        weights = self._all_weights()
        live_paths = self._live_paths()
        parents, selected = [()], F.lit(0)
        for depth in (1, 2, 3):
            nodes = sorted({path[:depth] for path in live_paths})
            children_by_parent = {parent: [] for parent in parents}
            for index, node in enumerate(nodes):
                target = node[2] if depth == 3 else index
                children_by_parent[node[:-1]].append(
                    {
                        "name": "/".join(map(str, node)),
                        "weight": weights[node],
                        "next": target,
                    }
                )
            children = nested_literal(
                list(children_by_parent.values()), f"array<array<{_CHILD_SCHEMA}>>"
            )[selected]
            selected = F.array_min(
                F.transform(children, lambda child: self._drawn(key, child))
            )["next"]
            parents = nodes
        return selected

    def _drawn(self, key: Column | str, child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), key, child["name"]), 12)
            + 0.5
        ) / 2**52
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"),
            child["next"].alias("next"),
        )

    def _all_weights(self) -> Counter:
        weights = Counter(self.weights)
        for depth in (3, 2):
            for path in [
                path
                for path in weights
                if len(path) == depth and path[:-1] not in self.weights
            ]:
                weights[path[:-1]] += weights[path]
        return weights

    def _live_paths(self) -> list[Path]:
        weights = self._all_weights()
        return [
            path
            for path in self.weights
            if len(path) == 3 and all(weights[path[:depth]] for depth in (1, 2, 3))
        ]


def assign_shards(
    docs: DataFrame,
    tree: ShardTree,
    key_col: str = "doc_id",
    max_cell_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``shard``, determined only by the key and the tree, and ``slot``, a contiguous 0-based index per shard.

    Slots are ordered by a seeded hash of the key, so each shard is read in pseudorandom order. They are
    numbered per hash range (cell), so rows are shuffled once and no task processes a whole shard. A cell
    skewed by a hot key is range-sorted across multiple tasks. Adjacent rows are then interleaved an
    eighth of the shard apart, so that copies of a document are not read in the same batch.

    Every row gets a slot. Rows with equal keys, including null, share a shard and are ordered by
    content hash. Other columns pass through unless they share a name with a result column.
    """
    cell_bits = (
        _CELLS_PER_PARTITION * shuffle_partitions(docs) // len(tree.shards) + 1
    ).bit_length()
    key_hash = F.xxhash64(F.lit(tree.seed), key_col)
    aliased = AliasedFrame(
        docs,
        shard=tree.shard_of(key_col),
        cell=F.shiftright(key_hash, 64 - cell_bits),
        rank=key_hash,
    )

    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - F.col("count")
    shard_rows = F.sum("count").over(Window.partitionBy("shard"))
    cell_stats = materialize_with_stats(
        aliased.frame.groupBy(_CELL)
        .count()
        .withColumns({"first_slot": first_slot, "shard_rows": shard_rows})
    )
    is_skewed = F.col("count") > max_cell_rows
    joined_df = join_lookup(aliased.frame, cell_stats, _CELL)

    sort_keys = ["shard", "rank", content_hash(aliased.frame.drop("cell"))]
    index_in_cell = (
        F.row_number().over(Window.partitionBy(_CELL).orderBy(*sort_keys)) - 1
    )
    assigned_df = joined_df.filter(~is_skewed).withColumn(
        "slot", F.col("first_slot") + index_in_cell
    )
    if not cell_stats.frame.filter(is_skewed).isEmpty():
        numbered_df = number_rows(joined_df.filter(is_skewed), sort_keys, "slot")
        offsets_df = numbered_df.groupBy(_CELL).agg(
            F.max(F.col("first_slot") - F.col("slot")).alias("shift")
        )
        skewed_df = join_lookup(numbered_df, offsets_df, _CELL).withColumn(
            "slot", F.col("slot") + F.col("shift")
        )
        assigned_df = assigned_df.unionByName(skewed_df.drop("shift"))
    return aliased.restore(
        assigned_df, {**columns_by_name("shard"), "slot": _interleaved_slot()}
    )


def _interleaved_slot() -> Column:
    """Remap ``slot`` by splitting a shard's ``shard_rows`` into round-robin groups. The first groups get the remainder."""
    group = f"(slot % {_INTERLEAVE_GROUPS})"
    return F.expr(
        f"{group} * (shard_rows div {_INTERLEAVE_GROUPS}) + least({group}, shard_rows % {_INTERLEAVE_GROUPS}) + slot div {_INTERLEAVE_GROUPS}"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
