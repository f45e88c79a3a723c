"""Task-level logic for ``suffix_dedup``: split text into anchored suffixes, then sort and classify one bucket."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlens.llm.words import iter_values, batch_by_size

# A piece covers bytes ``start`` to ``end`` of a document: the bytes ``before`` its anchor, then the ``suffix``.
PIECE_SCHEMA = pa.schema(
    {
        "suffix": pa.binary(),
        "before": pa.binary(),
        "id_hash": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

REPEATED, UNDECIDED = "repeated", "undecided"

_BYTES_PER_BLOCK = 2**16
_ROWS_PER_STEP = 2**12
_POSITION_MASK = np.uint64(2**32 - 1)
_RANK_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """A contiguous byte range of a document, beginning at offset ``start``."""

    id_hash: int
    text_hash: int
    start: int
    data: bytes


def iter_chunks(rows: pa.RecordBatch | pa.Table) -> Iterator[Chunk]:
    return map(Chunk, *(iter_values(rows[name]) for name in Chunk._fields))


def split_into_pieces(
    chunks: Iterable[Chunk], length: int, depth: int, whole: bool = True
) -> Iterator[pa.RecordBatch]:
    """Split chunks so that each ``length``-byte window falls in one piece, along with its ``depth``-byte anchor.

    If ``whole`` is false, each piece stores only the anchor bytes.
    """
    for batch in batch_by_size(
        _split_into_blocks(chunks, length),
        _BYTES_PER_BLOCK,
        size=lambda chunk: len(chunk.data),
    ):
        id_hashes, text_hashes, offsets, parts = zip(*batch)
        data = b"".join(parts)
        bounds = np.cumsum([0, *map(len, parts)])
        window_anchors = _find_anchors(data, length, depth)
        splits = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(np.diff(window_anchors)) + 1,
                    bounds[:-1],
                    bounds[1:] - length + 1,
                ]
            )
        )
        chunk_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] + length <= bounds[chunk_idx + 1]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds] + length - 1
        chunk_idx = chunk_idx[in_bounds]

        anchors = window_anchors[starts]
        suffixes = _slices(data, anchors, ends if whole else anchors + depth)
        prefixes = (
            _slices(data, starts, anchors) if whole else pa.repeat(b"", len(starts))
        )
        # Periodic text yields runs of identical pieces. Keep two to detect the repeat; extend the second over the rest.
        is_repeat = np.r_[
            False,
            _equals_next(suffixes) & _equals_next(prefixes) & (np.diff(chunk_idx) == 0),
        ]
        keep_idx = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
        ends = ends[np.r_[keep_idx[1:], len(ends)] - 1]
        chunk_idx = chunk_idx[keep_idx]

        shifts = (np.array(offsets) - bounds[:-1])[chunk_idx]
        locations = [
            np.array(id_hashes)[chunk_idx],
            np.array(text_hashes)[chunk_idx],
            starts[keep_idx] + shifts,
            ends + shifts,
        ]
        yield pa.record_batch(
            [suffixes.take(keep_idx), prefixes.take(keep_idx), *locations],
            schema=PIECE_SCHEMA,
        )


def sort_pieces(pieces: pa.Table) -> pa.Table:
    """Sort pieces by ``suffix``, then ``before``, matching Spark's binary ordering."""
    return pieces.take(
        multikey_quicksort(_sort_keys(pieces["suffix"], pieces["before"]))
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix (Bentley and Sedgewick, 1997).

    Each range of rows is partitioned three ways around a pivot in one column, and only the equal
    partition advances to the next column. Each step is vectorized across all unsorted ranges.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, columns = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        offsets = np.cumsum(sizes) - sizes
        rows = order[_concat_ranges(starts, sizes)]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[_concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, columns + step))
            starts = starts + counts
        starts, sizes, columns = np.concatenate(partitions, axis=1)
    return order


def classify_sorted_pieces(
    pieces: pa.Table, depths: Sequence[int], has_neighbours: bool
) -> Iterator[tuple[str, pa.Table]]:
    """Yield exact duplicate pieces as ``REPEATED``, and pieces that this bucket cannot resolve as ``UNDECIDED``.

    ``depths`` ranges from the current anchor depth up to the window length. Pieces that share an anchor
    but differ are split further and re-sorted, locally if the group is small and entirely in this bucket.
    """
    same_piece = _equals_next(pieces["suffix"]) & _equals_next(pieces["before"])
    yield REPEATED, pieces.filter(_pair_flags_to_row_mask(same_piece))

    same_anchor = _equals_next(pc.binary_slice(pieces["suffix"], 0, depths[0]))
    group_ids = np.cumsum(np.r_[0, ~same_anchor])
    unresolved_rows = np.flatnonzero(_pair_flags_to_row_mask(same_anchor & ~same_piece))
    unresolved_groups = group_ids[unresolved_rows]
    at_boundary = np.isin(unresolved_groups, group_ids[[0, -1]]) & has_neighbours
    is_deferred = at_boundary | (
        np.bincount(unresolved_groups)[unresolved_groups] > _ROWS_PER_STEP
    )
    yield UNDECIDED, pieces.take(unresolved_rows[is_deferred])

    local_rows = unresolved_rows[~is_deferred]
    local_groups = unresolved_groups[~is_deferred]
    for rows in np.split(
        local_rows, np.searchsorted(local_groups, local_groups[::_ROWS_PER_STEP])
    ):
        if len(rows):
            unresolved = pieces.take(rows)
            data = pc.binary_join_element_wise(
                unresolved["before"], unresolved["suffix"], b""
            )
            refined = split_into_pieces(
                iter_chunks(unresolved.append_column("data", data)),
                depths[-1],
                depths[1],
            )
            yield from classify_sorted_pieces(
                sort_pieces(pa.Table.from_batches(refined)),
                depths[1:],
                has_neighbours=False,
            )


def _split_into_blocks(chunks: Iterable[Chunk], length: int) -> Iterator[Chunk]:
    """Split chunks into overlapping blocks of bounded size, so that each window is in exactly one block."""
    for id_hash, text_hash, start, data in chunks:
        for offset in range(0, len(data) - length + 1, _BYTES_PER_BLOCK):
            yield Chunk(
                id_hash,
                text_hash,
                start + offset,
                data[offset : offset + _BYTES_PER_BLOCK + length - 1],
            )


def _find_anchors(data: bytes, length: int, depth: int) -> np.ndarray:
    """Return the offset of each window's minimizer: its lowest-ranked ``depth``-byte substring, leftmost on ties.

    The rank is a hash of the substring's first and last bytes, so equal windows have the same relative anchor.
    """
    count = len(data) - depth + 1
    edge_bytes = min(depth, 8)
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) & np.uint64(
        2 ** (8 * edge_bytes) - 1
    )
    ranks = (
        words[:count] * _RANK_MULTIPLIER + words[depth - edge_bytes :][:count]
    ) * _RANK_MULTIPLIER
    minima = ranks & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
    num_candidates, covered = length - depth + 1, 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def _sort_keys(*columns: pa.ChunkedArray) -> np.ndarray:
    """Encode each string as zero-padded big-endian 64-bit words, followed by its length."""
    lengths = [pc.binary_length(column).to_numpy() for column in columns]
    widths = [(col_lengths.max() + 7) // 8 for col_lengths in lengths]
    keys = np.empty((len(columns[0]), sum(widths) + len(columns)), np.uint64)
    for column, col_lengths, words in zip(
        columns, lengths, np.split(keys, np.cumsum(np.add(widths, 1)), axis=1)
    ):
        words[:, -1] = col_lengths
        if width := words.shape[1] - 1:
            for offset in range(0, len(keys), _ROWS_PER_STEP):
                padded = (
                    column.slice(offset, _ROWS_PER_STEP)
                    .to_numpy()
                    .astype(f"S{8 * width}")
                )
                words[offset : offset + _ROWS_PER_STEP, :-1] = padded.view(
                    ">u8"
                ).reshape(-1, width)
    return keys


def _slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _equals_next(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.equal(values[:-1], values[1:]).to_numpy(zero_copy_only=False).astype(bool)


def _pair_flags_to_row_mask(pair_flags: np.ndarray) -> np.ndarray:
    """Convert flags on adjacent pairs to a mask that selects both rows of each flagged pair."""
    return np.r_[pair_flags, False] | np.r_[False, pair_flags]
