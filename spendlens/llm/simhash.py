"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

Two fingerprints within the maximum Hamming distance must be within a small radius in at least one segment
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each segment
is therefore indexed separately, every entry probes a small Hamming ball around its value, and candidates
are verified on all 64 bits. Identical fingerprints are deduplicated, skewed cells (index buckets) are
split into blocks, and each task emits only a spanning forest of its verified edges.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import ROW_KEY, document_rows, prepare_documents
from spendlens.llm.words import iter_values
from spendlens.plans.components import connected_components, label_components
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import nested_literal
from spendlens.sources.scratch import materialize, materialize_with_stats

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTES_PER_BLOCK = 2**16
_PAIRS_PER_STEP = 2**19
_SPACE = re.compile(rb"\s")
_CELL = ["segment", "value"]


class _Segment(NamedTuple):
    shift: int
    bits: int
    radius: int

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks that flip up to ``radius`` bits of the segment."""
        flips_by_count = (
            combinations(range(self.bits), count) for count in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in positions)
            for flips in flips_by_count
            for positions in flips
        ]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. All rows are returned,
    including duplicates. Null texts and texts without words get fingerprint 0 and are matched normally.
    Rows that share an id are grouped by their own text; ``component_id`` is null only if every id in
    the group is null. Other columns are ignored.
    """
    groups_df = _assign_duplicate_groups(
        document_rows(docs, id_col, text_col).frame, shingle_words, max_distance
    )
    return groups_df.select(
        F.col("doc_id").alias(id_col),
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row per group from ``near_duplicate_groups``.

    The canonical row has the smallest id (nulls last), then the smallest text hash. Remaining ties
    are broken arbitrarily.
    """
    aliased = document_rows(docs, id_col, text_col)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    counts_df = (
        _assign_duplicate_groups(aliased.frame, shingle_words, max_distance)
        .groupBy(*ROW_KEY, is_canonical.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize_with_stats(
        counts_df.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    deduped_df = prepare_documents(aliased.frame, duplicate_keys, "left_anti")
    tied_canonical_keys = materialize_with_stats(
        duplicate_keys.frame.filter("is_first")
    )
    if tied_canonical_keys.row_count:
        deduped_df = deduped_df.unionByName(
            prepare_documents(
                aliased.frame, tied_canonical_keys, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return aliased.restore(deduped_df)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed bigint. A bit is 1 if set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text under ``shingle_words`` words is one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text or b"", shingle_words) for text in iter_values(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int,
    block_size: int = 512,
) -> DataFrame:
    """Return ``node, other`` edges over distinct fingerprints, with the connectivity of all pairs within ``max_distance``."""
    segments = _plan_segments(num_segments, max_distance)
    segment_values = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**bits - 1)
        for shift, bits, _ in segments
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", F.posexplode(F.array(*segment_values)).alias(*_CELL)
    )
    cells_df = entries_df.groupBy(_CELL).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_cells = materialize_with_stats(cells_df.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    index_df = materialize(
        join_lookup(entries_df, skewed_cells, _CELL)
        .groupBy(*_CELL, F.pmod(F.xxhash64("fingerprint"), num_blocks).alias("block"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("ones"),
            F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"),
        )
    )

    # Only probe blocks with an equal or smaller (value, block), so each pair of blocks is compared once.
    masks = nested_literal(
        [segment.ball() for segment in segments], "array<array<bigint>>"
    )
    neighbours_df = index_df.select(
        F.struct("*").alias("probe"),
        "segment",
        F.explode(masks[F.col("segment")]).alias("flips"),
    )
    neighbours_df = neighbours_df.withColumn(
        "value", F.col("probe.value").bitwiseXOR(F.col("flips"))
    ).filter("value <= probe.value")
    last_block = F.when(F.col("flips") == 0, F.col("probe.block")).otherwise(
        num_blocks - 1
    )
    probes_df = join_lookup(neighbours_df, skewed_cells, _CELL).select(
        *_CELL,
        F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"),
        *[
            F.col(f"probe.{name}").alias(f"probe_{name}")
            for name in ("members", "ones", "zeros")
        ],
    )
    # Lower bound on the distance: the bits that differ in every cross-block pair. Exact for single-entry blocks.
    may_match = (
        F.expr("bit_count(ones & probe_zeros | zeros & probe_ones)") <= max_distance
    )
    is_self_match = (F.size("members") == 1) & (
        F.col("members") == F.col("probe_members")
    )
    candidates_df = (
        probes_df.join(index_df, [*_CELL, "block"])
        .filter(may_match & ~is_self_match)
        .select("probe_members", "members")
    )
    # A retried task may produce a different spanning forest. Materialize to avoid mixing output from two attempts.
    return materialize(
        candidates_df.mapInArrow(
            lambda batches: _verify_candidate_edges(batches, max_distance),
            "node long, other long",
        )
    )


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the segment count that minimizes the estimated cost of probes and random collisions."""

    def estimate_cost(num_segments: int) -> float:
        # Shuffling one probe costs about as much as verifying 30 candidate pairs.
        return sum(
            sum(comb(bits, flips) for flips in range(radius + 1))
            * (30 + num_fingerprints / 2**bits)
            for _, bits, radius in _plan_segments(num_segments, max_distance)
        )

    return min(range(2, max(max_distance, 3)), key=estimate_cost)


def _plan_segments(num_segments: int, max_distance: int) -> list[_Segment]:
    """Build segments with ``sum(radius + 1) > max_distance``, so every matching pair is found in at least one."""
    widths = [(64 + index) // num_segments for index in reversed(range(num_segments))]
    radii = [(max_distance - index) // num_segments for index in range(num_segments)]
    return [
        _Segment(*fields)
        for fields in zip(accumulate(widths, initial=0), widths, radii)
        if fields[2] >= 0
    ]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus ``first``: the id and text hash of its group's canonical row."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 63"
        )
    simhash = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select("doc_id", *ROW_KEY, simhash))
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = materialize_with_stats(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    edges_df = find_hamming_edges(
        distinct.frame,
        max_distance,
        choose_segment_count(distinct.row_count, max_distance),
    )

    # Most documents are singleton groups, so leave them out of the lookup table.
    duplicates_df = materialize(
        distinct.frame.join(
            connected_components(edges_df).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_df = duplicates_df.groupBy("component").agg(F.min("first").alias("first"))
    lookup_df = join_lookup(
        duplicates_df.drop("first"), canonical_df, ["component"]
    ).drop("component")
    return join_lookup(fingerprints_df, lookup_df, ["fingerprint"]).withColumn(
        "first", F.coalesce("first", sort_key)
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles in order, in blocks of fewer than 2**16."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        space_match = _SPACE.search(text, start + _BYTES_PER_BLOCK)
        end = space_match.start() if space_match else len(text)
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = np.prod(
            [column.value_lengths().to_numpy() for column in batch.columns],
            axis=0,
            dtype=np.int64,
        )
        _, starts, sizes = np.unique(
            np.cumsum(pair_counts) // _PAIRS_PER_STEP,
            return_index=True,
            return_counts=True,
        )
        for start, size in zip(starts, sizes):
            endpoints = _find_near_pairs(
                *batch.slice(start, size).columns, max_distance
            )
            nodes, node_indices = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            roots = nodes[label_components(*node_indices.reshape(2, -1), len(nodes))]
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], names=["node", "other"]
            )


def _find_near_pairs(
    probes: pa.ListArray, members: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cross join each row's two blocks and return the left and right fingerprints of pairs within ``max_distance``."""
    block_sizes = members.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
    pairs_per_probe = block_sizes[row_indices]
    offsets = np.cumsum(block_sizes)[row_indices] - np.cumsum(pairs_per_probe)
    left = np.repeat(probes.flatten().to_numpy(), pairs_per_probe)
    right = members.flatten().to_numpy()[
        np.arange(len(left)) + np.repeat(offsets, pairs_per_probe)
    ]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_match], right[is_match]
