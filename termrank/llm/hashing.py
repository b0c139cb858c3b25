"""Vectorized 64-bit hashes of the words and word shingles of many texts at once.

Texts arrive as Arrow binary columns (UTF-8 bytes). Work goes over pieces of
about a megabyte, so memory does not depend on the batch or on one long text
beyond eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Words are runs of bytes other than the space and the control characters 9 to 13.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A-Z count as a-z.
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base², ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the usual size is kept, larger ones serve one long word."""
    size = max(n, PIECE_BYTES)
    if size not in _tables:
        made = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        if size > PIECE_BYTES:
            return made
        _tables[size] = made
    return _tables[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _piece_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in ``data`` (which ends at a word's end)."""
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of all words; A-Z count as a-z."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            window = _IS_SPACE[data[end : end + PIECE_BYTES]]
            end += int(window.argmax()) if window.any() else len(window)
        s, h = _piece_words(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of all words together where there are fewer."""
    if not len(words):
        return words
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_POSITION_FACTORS[: len(words)]):
        total += words[i : i + n] * factor
    return distinct(mix(total + np.uint64(min(len(words), SHINGLE_WORDS))))


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each row (none for a null), without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield raw[lo:hi]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each row's text."""
    group: list[np.ndarray] = []
    size = 0
    for text in texts_of(column):
        group.append(text)
        size += len(text)
        if size >= PIECE_BYTES // 4:
            yield from _sets_of_group(group)
            group, size = [], 0
    yield from _sets_of_group(group)


def _sets_of_group(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Hash the words of several texts in one go, then cut them back into texts."""
    if not texts:
        return
    gap = np.full(1, 32, dtype=np.uint8)
    joined = np.concatenate([part for text in texts for part in (text, gap)])
    starts, words = word_hashes(joined)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in texts]))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield shingle_set(words[lo:hi])
