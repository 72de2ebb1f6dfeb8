"""A full-text index of one shard of documents: find any phrase, count it, locate it.

The shard's words become numbers, their suffixes are sorted, and the word before each
suffix goes into a wavelet matrix. Reading a phrase backwards narrows the range of
suffixes that start with it, one rank lookup a word. Every ``SAMPLE``-th position is
kept, and a match walks back to the nearest one to learn where it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from catalogforge.llm.wavelet import WaveletMatrix

SAMPLE = 8
#: Three ranks fit in one 63-bit sort key while an index holds fewer positions than this.
MOST_POSITIONS = 1 << 21


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Order the suffixes of a sequence whose last symbol occurs once.

    Each step sorts by three neighbouring ranks, so the compared length triples; only
    suffixes that still tie are sorted again.
    """
    size = len(symbols)
    rank, step = symbols.astype(np.int64), 1
    open_slots = np.arange(size)
    order = np.arange(size)
    wide = size + int(rank.max()) >= MOST_POSITIONS
    while len(open_slots):
        rows = order[open_slots]
        second = rank[np.minimum(rows + step, size - 1)]
        third = rank[np.minimum(rows + 2 * step, size - 1)]
        if wide:
            by = np.lexsort((third, second, rank[rows]))
            rows, second, third = rows[by], second[by], third[by]
            first = rank[rows]
            new = (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(third) != 0)
        else:
            key = (rank[rows] << 42) | (second << 21) | third
            by = np.argsort(key)
            rows, new = rows[by], np.diff(key[by]) != 0
        order[open_slots] = rows
        starts = np.concatenate([[True], new])
        rank[rows] = open_slots[np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))]
        alone = starts & np.concatenate([new, [True]])
        open_slots, step = open_slots[~alone], step * 3
    return order


class PhraseIndex:
    """Indexes texts given as hashes of their words; ``first`` has each text's first word."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        coded = pa.array(hashes).dictionary_encode()
        self.vocabulary = coded.dictionary
        texts = len(first) - 1
        # One border follows each text. Borders are all different and sort before words.
        border = first[1:] + np.arange(texts)
        symbols = np.zeros(len(hashes) + texts, np.int64)
        symbols[border] = np.arange(texts)
        inside = np.ones(len(symbols), bool)
        inside[border] = False
        symbols[inside] = coded.indices.to_numpy().astype(np.int64) + texts
        order = sort_suffixes(symbols)
        # The index itself needs one common border symbol, 0.
        symbols = np.maximum(symbols - texts + 1, 0)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.matrix = WaveletMatrix.build(symbols[order - 1], int(symbols.max()).bit_length() or 1)
        # A walk back must not cross a border, so each text's first position is kept too.
        kept = np.arange(len(symbols)) % SAMPLE == 0
        kept[0] = True
        kept[border[:-1] + 1] = True
        self.is_kept = kept[order]
        self.kept_before = np.concatenate([[0], np.cumsum(self.is_kept)])
        self.kept = order[self.is_kept]
        self.border = border

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words in this index; -1 for words it does not hold."""
        found = pa.compute.index_in(pa.array(hashes), value_set=self.vocabulary)
        return found.fill_null(-2).to_numpy().astype(np.int64) + 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; a phrase is a row of symbols."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.matrix.size)
        high[(phrases < 0).any(axis=1)] = 0
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero(low < high)
            symbol = symbol[live]
            low[live] = self.starts[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.starts[symbol] + self.matrix.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text, and the place of the word in the shard, where each suffix starts."""
        rows, at = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        for steps in range(SAMPLE):
            done = self.is_kept[rows[walking]]
            ended = walking[done]
            at[ended] = self.kept[self.kept_before[rows[ended]]] + steps
            walking = walking[~done]
            if not len(walking):
                break
            symbol = self.matrix.access(rows[walking])
            rows[walking] = self.starts[symbol] + self.matrix.rank(symbol, rows[walking])
        text = np.searchsorted(self.border, at)
        return text, at - text
