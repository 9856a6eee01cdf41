"""Words and byte strings of Arrow text columns as 64-bit hashes, whole batches at a time.

Words are the runs between separators; letters A-Z count as lower case.  Equal
words have equal hashes in every task, so counts and joins run on long columns
instead of strings.  No row-by-row Python is involved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space and every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_POWERS = np.cumprod(np.full(1 << 12, _MULTIPLIER))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * n, _MULTIPLIER))
    return _POWERS


def text_chunks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text or binary column into runs of whole rows of about ``max_bytes``.

    Yields the first row's index, the UTF-8 bytes and each row's offset in them
    (one more than rows).  Null counts as empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of several texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of the texts that ``offsets`` cuts from ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[offsets < n]
    begins[at] = inside[at]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    at = offsets[offsets > 0] - 1
    closes[at] = inside[at]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    data = _LOWER[data]
    if not len(starts):
        return Words(data, starts, ends, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    lengths = ends - starts
    where = np.flatnonzero(inside)
    total = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(len(where)) - np.repeat(total[:-1], lengths)
    values = _BYTE[data[where]] * _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, total[:-1]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    counts = np.diff(found.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    last = np.repeat(found.first[1:], runs)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    h = np.zeros(len(start), np.uint64)
    for j in range(size):
        h = h * _MULTIPLIER + np.where(start + j < last, padded[start + j], np.uint64(0))
    return mix(h), first


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, built by doubling."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    h, width = _BYTE[data], 1
    while width < size:
        step = min(width, size - width)
        h = h[:-step] * np.uint64(0xD1342543DE82EF95 + 2 * width) + h[step:]
        h ^= h >> np.uint64(31)
        width += step
    return mix(h)
