"""Detect documents that contain benchmark items, even with their sentences or clauses reordered.

A seed is an n-gram of ``min_match`` words. A single scan prefilters each document's seeds against a
bounded-size Bloom filter of the benchmark. The remaining seeds are joined to the items' seeds, and
greedy string tiling runs on each document-item pair. It only needs the words covered by their shared
seeds, since no tile can lie elsewhere. This shuffles no text and supports benchmarks of any size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import ROW_KEY, document_rows, prepare_documents, text_or_empty
from spendlens.llm.tiling import greedy_tiles
from spendlens.llm.words import (
    KarpRabin,
    HashedWords,
    iter_values,
    hash_words,
    splitmix64,
)
from spendlens.plans.lookups import join_lookup
from spendlens.sources.scratch import materialize, materialize_with_stats

MIN_MATCH = 4
MIN_COVERAGE = 0.6

# The Bloom filter has about one 64-bit block per seed, within these bounds (0.5 to 32 MiB). A saturated
# filter lets more false positives into the join, which is slower but does not change the result.
_FILTER_CELL_BITS = range(16, 23)
# A seed's lowest bits select its block. The six bits at each of these offsets select a bit within it.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)

# Sentinel for words omitted from an excerpt, so that no tile spans them.
_GAP = np.uint64(0)

_ITEM_KEY = ["item_id", "item_hash"]
_TILE_FIELDS = ("item_start", "doc_start", "length")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with a ``contaminated`` flag, the leaked item count ``n_items``, and the best match.

    The best match is the item with the highest coverage, reported as ``item_id``, ``coverage`` and
    ``tiles`` (in word positions). Ties go to the smallest id. Clean documents get nulls and coverage 0.

    ``benchmark`` must have ``item_id`` and ``text``. An item has leaked if tiles of at least ``min_match``
    words cover ``min_coverage`` of its words. Matching ignores case, punctuation and whitespace.

    All rows are returned, and each is checked on its full text regardless of its id. Null and empty
    texts are clean. Items that are null or shorter than one tile never match, and duplicate items count
    once. Other columns pass through unless their names collide with an output column.
    """
    rows = document_rows(docs, id_col, text_col)
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    leaks = _find_leaks(rows.frame, benchmark, min_match, min_coverage)
    leak_summary = leaks.groupBy(ROW_KEY).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    output_columns = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("best.item_id"),
        "coverage": F.coalesce("best.coverage", F.lit(0.0)),
        "tiles": F.col("best.tiles"),
    }
    return rows.restore(prepare_documents(rows.frame, leak_summary), output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    rows = document_rows(docs, id_col, text_col)
    contaminated_keys = (
        _find_leaks(rows.frame, benchmark, min_match, min_coverage)
        .select(ROW_KEY)
        .distinct()
    )
    return rows.restore(prepare_documents(rows.frame, contaminated_keys, "left_anti"))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return one row per document and leaked item, with its ``tiles`` and ``coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    text = text_or_empty("text")
    texts = benchmark.select(
        "item_id", F.xxhash64(text).alias("item_hash"), text.alias("text")
    ).distinct()
    words = F.arrow_udf(_word_hashes, "array<bigint>")(F.col("text").cast("binary"))
    items = materialize_with_stats(
        texts.select(
            *_ITEM_KEY, words.alias("words"), _extract_seeds(min_match).alias("seeds")
        )
    )
    item_seeds = items.frame.select(
        *_ITEM_KEY, F.size("words").alias("size"), F.explode("seeds.seed").alias("seed")
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    hits = docs.select(
        *ROW_KEY, _extract_seeds(min_match, bloom_filter).alias("seeds")
    ).select(*ROW_KEY, F.inline("seeds"))
    doc_seeds = materialize(
        hits.groupBy(*ROW_KEY, "seed").agg(F.collect_set("start").alias("doc_starts"))
    )
    required_seeds = _select_required_seeds(item_seeds, min_match, min_coverage)
    candidate_pairs = (
        join_lookup(doc_seeds, required_seeds, ["seed"], "inner")
        .select(*ROW_KEY, *_ITEM_KEY)
        .distinct()
    )

    matches = materialize(
        join_lookup(materialize(candidate_pairs), items, _ITEM_KEY, "inner")
        .select(
            *ROW_KEY,
            *_ITEM_KEY,
            F.explode(F.array_distinct("seeds.seed")).alias("seed"),
        )
        .join(doc_seeds, [*ROW_KEY, "seed"])
        .groupBy(*ROW_KEY, *_ITEM_KEY)
        .agg(F.collect_list(F.struct("seed", "doc_starts")).alias("shared"))
    )

    def tile_batch(item_words: pa.Array, shared: pa.Array) -> pa.Array:
        tiles = map(partial(_compute_tiles, min_match), item_words, iter_values(shared))
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32())))
        )

    tiling_udf = _single_eval_udf(
        tile_batch, "array<struct<item_start: int, doc_start: int, length: int>>"
    )
    coverage_upper_bound = (
        F.size(F.flatten("shared.doc_starts")) * min_match / F.size("words")
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda acc, length: acc + length
    )
    return (
        join_lookup(matches, items, _ITEM_KEY, "inner")
        .filter(coverage_upper_bound >= min_coverage)
        .withColumn("tiles", tiling_udf("words", "shared"))
        .select(
            *ROW_KEY,
            "item_id",
            "tiles",
            (covered_words / F.size("words")).alias("coverage"),
        )
        .filter(F.col("coverage") >= min_coverage)
    )


def _select_required_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select seeds for each item such that any leak must contain at least one (prefix filtering).

    Each item skips as many seeds as could not reach ``min_coverage`` on their own. The most frequent
    seeds are skipped first, so that a common phrase does not pair every document with every item.
    """
    seed_counts = item_seeds.groupBy("seed").agg(F.count("*").alias("holders"))
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "seed")), asc=False
    )["seed"]
    num_skipped = F.floor((F.floor(F.col("size") * min_coverage) - 1) / min_match)
    required_seeds = F.filter("seeds", lambda _, rank: rank >= num_skipped)
    return (
        join_lookup(item_seeds, seed_counts, ["seed"], "inner")
        .groupBy(*_ITEM_KEY, "size")
        .agg(seeds_by_frequency.alias("seeds"))
        .select(*_ITEM_KEY, F.explode(F.array_distinct(required_seeds)).alias("seed"))
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark's seeds in Spark, collecting at most one row per block."""
    num_blocks = 2 ** int(
        np.clip(
            item_seeds.count().bit_length(), _FILTER_CELL_BITS[0], _FILTER_CELL_BITS[-1]
        )
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    nonzero_blocks = (
        item_seeds.groupBy(F.col("seed").bitwiseAND(num_blocks - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return blocks


def _probe_bloom_filter(blocks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _BLOOM_BIT_SHIFTS:
        candidates = seeds[indices]
        indices = indices[
            blocks[candidates & (len(blocks) - 1)] >> (candidates >> shift & 63) & 1
            == 1
        ]
    return indices


def _single_eval_udf(function: Callable, sql_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that Catalyst won't duplicate into a filter on its result, which needs a second worker."""
    return F.arrow_udf(function, sql_type).asNondeterministic()


def _word_hashes(texts: pa.Array) -> pa.Array:
    batches = hash_words(iter_values(texts))
    hashes = [
        text
        for words in batches
        for text in np.split(words.hashes[:, 0].view(np.int64), words.bounds[1:-1])
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


def _extract_seeds(min_match: int, bloom_filter: Broadcast | None = None) -> Column:
    """Extract each ``seed`` and its ``start`` from the ``text`` column, applying the Bloom filter if given."""

    def extract_from_words(words: HashedWords) -> pa.Array:
        seeds = _seed_hashes(words.hashes[:, 0], min_match)
        starts = (
            _probe_bloom_filter(bloom_filter.value, seeds)
            if bloom_filter
            else np.arange(len(seeds))
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + min_match <= words.bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        fields = [
            pa.array(seeds[starts]),
            pa.array(starts - words.bounds[text_indices], pa.int32()),
        ]
        seed_structs = pa.StructArray.from_arrays(fields, ["seed", "start"])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), seed_structs
        )

    def extract_from_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_from_words(words) for words in hash_words(iter_values(texts))]
        )

    return _single_eval_udf(
        extract_from_texts, "array<struct<seed: bigint, start: int>>"
    )(F.col("text").cast("binary"))


def _seed_hashes(words: np.ndarray, min_match: int) -> np.ndarray:
    return splitmix64(KarpRabin(words).windows(min_match)).view(np.int64)


def _compute_tiles(
    min_match: int, item_words: pa.ListScalar, shared: list[dict]
) -> list[tuple]:
    """Tile an item against a document excerpt, reconstructed from the item's words in their shared seeds."""
    pattern = item_words.values.to_numpy().view(np.uint64)
    start_by_seed = {
        seed: start
        for start, seed in enumerate(_seed_hashes(pattern, min_match).tolist())
    }
    starts = np.array(
        [
            (start, start_by_seed[match["seed"]])
            for match in shared
            for start in match["doc_starts"]
        ]
    )
    doc_indices, item_indices = (starts.T[:, :, None] + np.arange(min_match)).reshape(
        2, -1
    )
    positions, first_indices = np.unique(doc_indices, return_index=True)
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    excerpt, positions = np.insert(
        pattern[item_indices[first_indices]], gaps, _GAP
    ), np.insert(positions, gaps, -1)
    return [
        (start, positions[offset], length)
        for start, offset, length in greedy_tiles(pattern, excerpt, min_match)
    ]
