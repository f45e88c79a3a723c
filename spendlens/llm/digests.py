"""Locality-sensitive text fingerprints based on quartile bucket digests.

Byte triplets from a sliding five-byte window are hashed into buckets. A digest contains the text's
log-scaled length, two ratios of the bucket count quartiles, and two bits per bucket encoding the
quartile of its count. The scheme follows Oliver, Cheng and Chen, "TLSH - A Locality
Sensitive Hash" (2013), but uses different hash functions.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import text_or_empty
from spendlens.llm.words import iter_values, batch_by_size, splitmix64

NUM_BUCKETS = 256

# Distance costs: per bucket for quartiles 0 to 3 apart, then the per-step cost and cap for a header field.
_QUARTILE_COST = np.array([0, 1, 2, 6], np.uint8)
_HEADER_STEP_COST, _HEADER_MOST_COST = 6, 96
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + NUM_BUCKETS // 4

# Distances are capped at this value, which is roughly the distance between unrelated texts.
MAX_DIFFERENCE = 2 * NUM_BUCKETS + _HEADER_BYTES * _HEADER_MOST_COST

_WINDOW = 5
_BYTES_PER_BLOCK = 2**16
_PAIR_SHIFTS = np.array([6, 4, 2, 0], np.uint8)

# Each triplet is the window's last byte plus two others, so overlapping windows never count it twice.
_TRIPLET_MASKS = [
    np.uint64(sum(0xFF << 8 * pos for pos in (*pair, 4)))
    for pair in combinations(range(4), 2)
]
_MULTIPLIERS = splitmix64(
    np.arange(1, len(_TRIPLET_MASKS) + 1, dtype=np.uint64)
) | np.uint64(1)


def with_digests(
    docs: DataFrame, output_col: str = "fingerprint", *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the hex digest of the full text.

    The digest depends only on the text. Every row gets one regardless of text length, and null is
    treated as empty. Other columns pass through, and no shuffle is needed.
    """
    return docs.withColumn(
        output_col,
        F.arrow_udf(_digest_column, "string")(text_or_empty(text_col).cast("binary")),
    )


def difference(digest: Column | str, other: Column | str) -> Column:
    """Return the symmetric distance, from 0 for equal digests to ``MAX_DIFFERENCE``, or null if either is null."""
    return F.arrow_udf(_difference_column, "int")(digest, other)


def digest_similarity(digest: Column | str, other: Column | str) -> Column:
    """Convert ``difference`` to a similarity score from 0 to 1, where 1 means equal digests."""
    return 1 - difference(digest, other) / MAX_DIFFERENCE


def _digest_column(texts: pa.Array) -> pa.Array:
    batches = batch_by_size(
        iter_values(texts), _BYTES_PER_BLOCK, size=lambda text: len(text) + NUM_BUCKETS
    )
    return pa.array(
        [
            digest.tobytes().hex()
            for batch in batches
            for digest in _compute_digests(batch)
        ],
        pa.string(),
    )


def _compute_digests(texts: Sequence[bytes]) -> np.ndarray:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(2)
    body = (codes.reshape(len(texts), -1, 4) << _PAIR_SHIFTS).sum(2)
    # Four steps per doubling of the length. Integer arithmetic keeps this deterministic across machines.
    log_lengths = [(len(text) ** 4).bit_length() for text in texts]
    ratios = 32 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return np.column_stack([log_lengths, ratios, body]).astype(np.uint8)


def _bucket_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of bucket counts per text, over all windows overlapping it. Both ends are zero-padded."""
    padding = bytes(_WINDOW - 1)
    data = padding.join([b"", *texts, bytes(8)])
    bounds = np.cumsum([0, *(len(text) + len(padding) for text in texts)])
    windows = np.ndarray(bounds[-1], "<u8", data, strides=1)
    row_offsets = np.arange(len(texts)) * NUM_BUCKETS
    counts = np.zeros(len(texts) * NUM_BUCKETS, np.int64)
    for start in range(0, len(windows), _BYTES_PER_BLOCK):
        block = windows[start : start + _BYTES_PER_BLOCK].copy()
        window_row_offsets = np.repeat(
            row_offsets, np.diff(bounds.clip(start, start + len(block)))
        )
        for mask, multiplier in zip(_TRIPLET_MASKS, _MULTIPLIERS):
            buckets = ((block & mask) * multiplier >> np.uint64(56)).view(np.int64)
            counts += np.bincount(window_row_offsets + buckets, minlength=len(counts))
    return counts.reshape(len(texts), NUM_BUCKETS)


def _difference_column(digests: pa.Array, others: pa.Array) -> pa.Array:
    (header, codes), (other_header, other_codes) = _decode_digests(
        digests
    ), _decode_digests(others)
    header_distance = np.minimum(
        np.abs(header - other_header) * _HEADER_STEP_COST, _HEADER_MOST_COST
    ).sum(1)
    bucket_distance = _QUARTILE_COST[np.abs(codes - other_codes)].sum(1, dtype=np.int64)
    null_mask = pc.or_(digests.is_null(), others.is_null()).to_numpy(
        zero_copy_only=False
    )
    return pa.array(
        np.minimum(header_distance + bucket_distance, MAX_DIFFERENCE),
        pa.int32(),
        mask=null_mask,
    )


def _decode_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = bytes.fromhex("".join(digests.fill_null("00" * _DIGEST_BYTES).to_pylist()))
    rows = np.frombuffer(data, np.uint8).reshape(len(digests), _DIGEST_BYTES)
    codes = (rows[:, _HEADER_BYTES:, None] >> _PAIR_SHIFTS & 3).reshape(
        len(digests), NUM_BUCKETS
    )
    return rows[:, :_HEADER_BYTES].astype(np.int64), codes.astype(np.int8)
