"""Word shingles of whole texts, hashed a batch at a time with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All words of a batch are hashed in a few passes over its bytes: the hash is
polynomial, so the hash of any span comes from two prefix sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that make up words: all but white space, or letters and digits only.
# Bytes of non-ASCII characters belong to words in either case.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False
LETTERS_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BLOCK_BYTES = 1 << 19
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, `size` or more."""
    for length, tables in _powers.items():
        if length >= size:
            return tables
    length = max(_BLOCK_BYTES + (_BLOCK_BYTES >> 1), size)
    tables = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if length <= 2 * _BLOCK_BYTES:
        _powers[length] = tuple(tables)
    return tuple(tables)


def word_spans(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray = VISIBLE):
    """Where the words in `data` begin and end; none reaches into another text.

    `starts` holds where each text begins in `data`, and the end of the last.
    """
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = starts[:-1][starts[:-1] < len(data)]
    begins[first] = inside[first]
    last = starts[1:][starts[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class SpanHasher:
    """Hashes any span of `data`, letters A-Z counting as lower case."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = _LOWER[data].astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers[: len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return mix((self._sums[after] - self._sums[first]) * self._inverses[first])


def word_hashes(
    data: np.ndarray, starts: np.ndarray, in_word: np.ndarray = VISIBLE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in `data` and, per text, where its words begin."""
    first, after = word_spans(data, starts, in_word)
    return SpanHasher(data)(first, after), np.searchsorted(first, starts)


def text_blocks(texts: pa.Array):
    """Cut an Arrow text column into (first row, bytes, text starts) blocks.

    Blocks hold about 0.5 MB, or one longer text, so memory does not grow with
    the batch. NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def shingle_sets(texts: pa.Array, width: int):
    """Per text, its distinct `width`-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle, and a
    text without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, starts in text_blocks(texts):
        words, bounds = word_hashes(data, starts)
        windows = max(0, len(words) - width + 1)
        hashes = np.zeros(windows, dtype=np.uint64)
        for i in range(width):
            hashes += words[i : i + windows] * factors[i]
        hashes = mix(hashes)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= width:
                yield np.unique(hashes[begin : end - width + 1])
            elif end > begin:
                whole = (words[begin:end] * factors[: end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
