"""Vectorised word splitting over Arrow string columns, shared by the text operators.

A batch of texts is handled as one byte array: a table says which bytes belong to
words and another rewrites them (lower case). Words never cross two texts. NULL
texts hold no words. Two words count as equal when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once. More takes longer a byte, and its arrays no longer fit small workers.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes of words between white space (space and the five control characters).
NOT_SPACE = ~np.isin(_BYTES, [0x20, 9, 10, 11, 12, 13])
#: Bytes of words made of letters and digits; every character beyond ASCII counts.
ALNUM = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: Rewrites A-Z to a-z and leaves every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of a run of texts, one after the other.

    ``start`` and ``end`` are byte positions in ``data``; text ``i`` owns the words
    from ``first[i]`` up to ``first[i + 1]`` and the bytes from ``offsets[i]`` on.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; NULL reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, member: np.ndarray = NOT_SPACE,
                rewrite: np.ndarray | None = None) -> Words:
    """Find the maximal runs of ``member`` bytes in every text."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = member[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    border = offsets[:-1]
    starts[border] = inside[border]
    ends = ~inside
    ends[border] = True
    ends[0] = False
    ends[1:] &= inside[:-1]
    start = np.flatnonzero(starts)
    return Words(data if rewrite is None else rewrite[data], offsets, start,
                 np.flatnonzero(ends), np.searchsorted(start, offsets))


def _letters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words without what lies between them, and where each word ends."""
    length = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return words.data[spread(words.start, length)], ends


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all runs, each given by its start and its length."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - ends + length, length) + np.arange(total)


def word_strings(words: Words) -> pa.Array:
    """The words as an Arrow string column."""
    letters, ends = _letters(words)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch and on every machine."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    letters, ends = _letters(words)
    length = np.diff(ends)
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
    terms = (letters.astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(terms, ends[:-1]))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words, text borders ignored."""
    count = max(0, len(hashes) - size + 1)
    total = hashes[:count].copy()
    for step in range(1, size):
        total = mix(total) * _BASE + hashes[step:step + count]
    return mix(total)
