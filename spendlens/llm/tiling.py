"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from spendlens.llm.words import KarpRabin


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _Tokens:
    """A token sequence (pattern or text) that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = KarpRabin(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        hashes = self._rolling.windows(length)
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[: len(hashes)])
        return starts, hashes[starts]

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints is enough: earlier tiles are at least this long, so none fits strictly inside.
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return non-overlapping matches between two arrays of token hashes, longest first.

    Ties are broken by the earliest start in the pattern, then in the text.
    """
    sequences = _Tokens(pattern), _Tokens(text)
    tiles = []
    length = min(len(pattern), len(text))
    while (length := _longest_match(*sequences, min_match, length)) >= min_match:
        tiles += _mark_matches(*sequences, length)
        length -= 1
    return tiles


def _longest_match(
    pattern: _Tokens, text: _Tokens, min_length: int, max_length: int
) -> int:
    """Return the longest unmarked match length within the bounds, or a value below ``min_length`` if there is none."""

    def has_no_match(length: int) -> bool:
        return set(pattern.free_windows(length)[1].tolist()).isdisjoint(
            text.free_windows(length)[1].tolist()
        )

    if max_length < min_length or not has_no_match(max_length):
        return max_length
    return (
        min_length
        - 1
        + bisect_left(range(min_length, max_length), True, key=has_no_match)
    )


def _mark_matches(pattern: _Tokens, text: _Tokens, length: int) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        while text_starts_by_hash[window_hash] and pattern.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            pattern_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
