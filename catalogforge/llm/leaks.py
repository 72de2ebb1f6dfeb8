"""Find and cut out passages of evaluation items in training documents.

Documents are taken shard by shard; each shard gets a phrase index in which all
windows of the items are looked up at once. A window is ``size`` neighbouring words of
an item; a shorter item is one window. A document word inside any occurrence of any
window is hit. Everything about a document is decided in the task that holds it, so
nothing is shuffled. The items pass through the driver in blocks of bounded size, each
of which is one more narrow step over the documents.

NULL texts and texts without words have no hits; neither do items without words. Items
with a NULL id mark words but are not listed. Repeated items count once, repeated
documents each for themselves. Without items nothing is hit. Other columns stay as they
are; the columns added here replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogforge.functions.text import strip_ws
from catalogforge.llm.phrase_index import PhraseIndex
from catalogforge.llm.texts import ALNUM, LOWER, spread, split_words, text_slices, word_hashes

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000
SHARD_BYTES = 1 << 20

LEAK_FIELDS = ("n_words long, n_hit long, leaked_items array<string>, "
               "leaked_spans array<struct<start: int, stop: int>>")


def item_windows(texts: pa.Array, size: int) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """By length: the distinct windows of all items, and (window, item) pairs."""
    words = split_words(texts, ALNUM, LOWER)
    hashes, count = word_hashes(words), np.diff(words.first)
    phrases, owners = {}, {}
    for length in np.unique(np.minimum(count, size)[count > 0]):
        items = np.flatnonzero(np.minimum(count, size) == length)
        windows = count[items] - length + 1
        start = spread(words.first[items], windows)
        phrases[int(length)], window = np.unique(
            hashes[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
        owners[int(length)] = np.unique(
            np.stack([window.ravel(), np.repeat(items, windows)], axis=1), axis=0)
    return phrases, owners


def _item_blocks(items: DataFrame, id_column: str, size: int, block_chars: int) -> Iterator[Broadcast]:
    """The items' windows in broadcasts of about ``block_chars`` characters."""
    context, ids, texts, held = items.sparkSession.sparkContext, [], [], 0

    def block() -> Broadcast:
        return context.broadcast((np.array(ids, object), *item_windows(pa.array(texts, pa.string()), size)))

    rows = items.select(F.col(id_column).cast("string"), "text").where("text IS NOT NULL").distinct()
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        held += len(text)
        if held >= block_chars:
            yield block()
            ids, texts, held = [], [], 0
    if texts:
        yield block()


def _hits(index: PhraseIndex, phrases: dict, owners: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of each occurrence, and the distinct (text, item) pairs."""
    at, lengths, pairs = [], [], []
    for length, windows in phrases.items():
        low, high = index.search(index.symbols(windows.ravel()).reshape(windows.shape))
        found = high - low
        text, word = index.locate(spread(low, found))
        at.append(word)
        lengths.append(np.full(len(word), length))
        seen = np.unique(np.stack([np.repeat(np.arange(len(found)), found), text], axis=1), axis=0)
        window, item = owners[length].T
        begin = np.searchsorted(window, seen[:, 0])
        many = np.searchsorted(window, seen[:, 0], "right") - begin
        pairs.append(np.stack([np.repeat(seen[:, 1], many), item[spread(begin, many)]], axis=1))
    return np.concatenate(at), np.concatenate(lengths), np.unique(np.concatenate(pairs), axis=0)


def mark_leaks(docs: DataFrame, items: DataFrame, item_id: str = "item_id", size: int = WINDOW_WORDS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the ``leaked_items`` found and the ``leaked_spans``.

    Spans are ranges of bytes in the UTF-8 text, merged where they touch or overlap.
    """
    new = StructType.fromDDL(LEAK_FIELDS)
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in new.names}]
    marked = docs.select(*kept, *[F.lit(None).cast(f.dataType).alias(f.name) for f in new])
    schema = marked.schema
    arrow = to_arrow_schema(schema)

    def search(block: Broadcast | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, phrases, owners = block.value if block else (None, {}, {})
        for batch in text_slices(batches, max_bytes=SHARD_BYTES):
            words = split_words(batch.column("text"), ALNUM, LOWER)
            cover = np.zeros(len(words.start) + 1, np.int64)
            listed = batch.column("leaked_items").to_pylist()
            for row, spans in enumerate(batch.column("leaked_spans").to_pylist()):
                for span in spans or ():  # what earlier blocks of items have found
                    begin, end = (int(np.searchsorted(words.start, words.offsets[row] + span[k]))
                                  for k in ("start", "stop"))
                    cover[begin] += 1
                    cover[end] -= 1
            if phrases and len(words.start):
                at, length, pairs = _hits(PhraseIndex(word_hashes(words), words.first), phrases, owners)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
                for row, item in pairs[[ids[i] is not None for i in pairs[:, 1]]]:
                    listed[row] = sorted({*(listed[row] or ()), ids[item]})
            hit = np.cumsum(cover)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(hit)])[words.first]
            # A span ends where the next word is free or belongs to another text.
            edge = np.zeros(len(hit) + 1, bool)
            edge[words.first] = True
            opens = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
            closes = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
            row = np.searchsorted(words.first, opens, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(words.start[opens] - words.offsets[row], pa.int32()),
                 pa.array(words.end[closes] - words.offsets[row], pa.int32())], ["start", "stop"])
            made = [np.diff(words.first), np.diff(total), [x or [] for x in listed], pa.ListArray.from_arrays(
                pa.array(np.searchsorted(opens, words.first), pa.int32()), spans)]
            old = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*old, *(pa.array(x, f.type) if not isinstance(x, pa.Array) else x.cast(f.type)
                         for x, f in zip(made, list(arrow)[len(kept):]))], schema=pa.schema(
                    [batch.schema.field(c) for c in kept] + list(arrow)[len(kept):]))

    blocks = list(_item_blocks(items, item_id, size, block_chars))
    for block in blocks or [None]:
        marked = marked.mapInArrow(lambda batches, block=block: search(block, batches), schema)
    return marked


def cut_leaks(marked: DataFrame) -> DataFrame:
    """Take the leaked spans out of ``text``; each leaves a single space."""
    data, spans = F.encode("text", "UTF-8"), F.col("leaked_spans")
    starts = F.array_append(spans["start"], F.length(data))
    ends = F.array_prepend(spans["stop"], F.lit(0))
    left = F.zip_with(ends, starts, lambda a, b: F.decode(F.substring(data, a + 1, b - a), "UTF-8"))
    return marked.withColumn("text", F.when(F.size(spans) > 0, strip_ws(F.array_join(left, " "))).otherwise(F.col("text")))
