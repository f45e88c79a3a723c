"""Convert texts to arrays of word hashes, processing a bounded block of characters at a time.

A word is a run of letters, digits and combining marks, compared case-insensitively. In scripts that are
written without spaces, each wide character is a word.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

BLOCK_CHARS = 2**17

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_SPACE = re.compile(r"\s")
_BETWEEN_WORDS, _IN_WORD, _OWN_WORD = range(3)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes for text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class KarpRabin:
    """Polynomial rolling hashes, modulo 2**64, for any span of a sequence of well-mixed symbols."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_BASE, len(symbols)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(symbols))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every window of ``length`` symbols, indexed by start offset."""
        count = max(len(self._sums) - length, 0)
        return (self._sums[length:] - self._sums[:count]) * self._shifts[:count]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which mixes every input bit into all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate over the values as Python objects, without copying the whole column."""
    return (value.as_py() for value in column)


def batch_by_size(
    items: Iterable[T], limit: int, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield batches of consecutive items with a total size of at most ``limit``. A larger item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size(item) > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size(item)
    if batch:
        yield batch


def hash_words(
    texts: Iterable[bytes], stem_lengths: Sequence[int] = ()
) -> Iterator[HashedWords]:
    """Hash the words of UTF-8 texts. Each word gets a full-word hash, then one prefix hash per stem length."""
    for batch in batch_by_size(
        (text.decode(errors="replace") for text in texts), BLOCK_CHARS
    ):
        starts, hashes = [], []
        for offset, block in iter_text_blocks(" ".join(batch)):
            block_starts, block_hashes = _hash_block(block, stem_lengths)
            starts.append(block_starts + offset)
            hashes.append(block_hashes)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in batch)])
        yield HashedWords(
            np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)
        )


def iter_text_blocks(
    text: str, boundary: re.Pattern = _SPACE
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, block)`` pairs split at ``boundary``, forcing a split if ``BLOCK_CHARS`` pass without a match."""
    start = 0
    while len(text) - start > 2 * BLOCK_CHARS:
        match = boundary.search(text, start + BLOCK_CHARS, start + 2 * BLOCK_CHARS)
        end = match.start() if match else start + 2 * BLOCK_CHARS
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _hash_block(
    block: str, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    codepoints = np.frombuffer(f" {block} ".encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    alphabet = np.flatnonzero(np.bincount(codepoints))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    class_lookup[alphabet] = [_char_class(chr(codepoint)) for codepoint in alphabet]
    symbol_lookup[alphabet] = splitmix64(
        np.array([_casefold_char(chr(codepoint)) for codepoint in alphabet], np.uint64)
    )

    char_classes = class_lookup[codepoints]
    is_boundary = (char_classes[:-1] != _IN_WORD) | (char_classes[1:] != _IN_WORD)
    starts = np.flatnonzero(is_boundary & (char_classes[1:] != _BETWEEN_WORDS))
    ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _BETWEEN_WORDS))
    hasher = KarpRabin(symbol_lookup[codepoints[1:]])
    stops = [ends, *(np.minimum(ends, starts + length) for length in stem_lengths)]
    return starts, np.stack(
        [
            splitmix64(hasher.spans(starts, stop) + np.uint64(n))
            for n, stop in enumerate(stops)
        ],
        1,
    )


def _char_class(char: str) -> int:
    if unicodedata.category(char)[0] not in "LMN":
        return _BETWEEN_WORDS
    return _OWN_WORD if unicodedata.east_asian_width(char) == "W" else _IN_WORD


def _casefold_char(char: str) -> int:
    folded = char.casefold()
    return ord(folded if len(folded) == 1 else char.lower()[0])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
