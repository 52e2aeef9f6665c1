"""Words of whole Arrow text columns as 64-bit hashes, computed in numpy without a Python loop per word.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Texts are UTF-8,
whose multi-byte characters hold no ASCII bytes, so working on bytes gives the words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
HASH_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of a run of texts: `hashes` in order, those of text i at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(count: int) -> np.ndarray:
    """The first `count` powers of the hash's base, kept for later calls."""
    global _powers
    if len(_powers) < count:
        steps = np.full(max(count, 4096), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Hashes of the spans of bytes that begin at `starts`, each up to the next; bytes with code 0 don't count at an end."""
    ends, sums = np.append(starts[1:], len(data)), []
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(starts[0], len(data), HASH_BYTES)), len(starts)))
    # About HASH_BYTES at a time, as each byte takes up several numbers of eight bytes here.
    for a, b in zip(cuts[:-1], cuts[1:]):
        sizes, first = ends[a:b] - starts[a:b], starts[a]
        place = np.arange(first, ends[b - 1]) - np.repeat(starts[a:b], sizes)
        sums.append(np.add.reduceat(codes[data[first : ends[b - 1]]] * powers(int(sizes.max()))[place], starts[a:b] - first))
    return mix(np.concatenate(sums))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, nulls as empty texts, and each text's bounds in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(texts: pa.Array, lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """Hash every word of a text column; null and empty texts have no words. `between` marks the bytes between words."""
    data, text_bounds = text_bytes(texts)
    data = LOWER[data] if lower else data
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = text_bounds[(text_bounds > 0) & (text_bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(text_bounds), np.int64), starts, ends, data)
    return Words(span_hashes(data, starts, np.where(between, np.uint64(0), _BYTE_CODES)), np.searchsorted(starts, text_bounds), starts, ends, data)


def text_slices(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of whole texts with about `most` bytes, which bounds working memory."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches in the same way, by one of their text columns."""
    for batch in batches:
        start = 0
        for part in text_slices(batch.column(column), most):
            yield batch.slice(start, len(part))
            start += len(part)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and each text's bounds in them.

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(found.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    where = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], runs)
    stop = np.repeat(found.bounds[1:], runs)
    hashes = np.zeros(len(where), np.uint64)
    padded = np.concatenate((found.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        hashes = hashes * _BASE + np.where(where + k < stop, padded[where + k], np.uint64(k))
    return mix(hashes), bounds


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, from prefix sums, and the number of the word that each begins with."""
    starts = np.arange(len(found.hashes) - size + 1 if len(found.hashes) >= size else 0)
    starts = starts[starts + size <= np.repeat(found.bounds[1:], np.diff(found.bounds))[: len(starts)]]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(found.hashes * powers(len(found.hashes)))))
    back = np.full(starts[-1] + 1, pow(int(_BASE), -1, 2**64), np.uint64)
    back[0] = 1
    return mix((sums[starts + size] - sums[starts]) * np.multiply.accumulate(back)[starts]), starts


def join_words(found: Words, keep: np.ndarray) -> pa.Array:
    """Texts of the words that `keep` marks, joined by one space; `found` must come from whole texts."""
    chosen = np.flatnonzero(keep)
    bounds = np.searchsorted(chosen, found.bounds)
    sizes = found.ends[chosen] - found.starts[chosen] + 1
    sizes[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    stops = np.cumsum(sizes)
    data = np.append(found.data, np.uint8(32))[np.arange(stops[-1] if len(stops) else 0) + np.repeat(found.starts[chosen] - stops + sizes, sizes)]
    data[(stops - 1)[sizes > found.ends[chosen] - found.starts[chosen]]] = 32
    offsets = np.concatenate(([0], stops))[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
