"""Token ids of a corpus in compressed, searchable shards, and counts of text lengths.

``write_token_shards`` encodes every text, ends it with a stop id and writes the ids
in ascending document order as Parquet rows, one wavelet matrix a row. A shard opened
from its row gives single tokens, counts a token and lists its occurrences without
unpacking the rest. Spark's own writer places the files, so they can lie in any store
and a lost task leaves nothing half written.

``length_histogram`` counts documents by encoded length; ``length_report`` turns the
counts into totals, quantiles and truncated totals for every context limit.

NULL and empty texts are documents without tokens (only the stop id in shards).
Repeated rows and equal ids are kept, each as a document of its own. An empty table
gives no shards and an empty histogram. Only the id and text columns are read.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogforge.llm.texts import Words, spread, split_words, text_slices, word_hashes, word_strings
from catalogforge.llm.wavelet import WaveletMatrix

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_TOKENS = 1 << 21
WORDS_A_CALL = 1000


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Turns columns of text into token ids, looking repeated words up.

    When the tokenizer drops white space, a text's ids are those of its words in a
    row, so each word is encoded once and remembered, up to ``max_words`` of them.
    Other tokenizers encode whole texts.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        one, two, both = self._ids(["one", "two", "one \n two"])
        self.by_word = both == one + two
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        # Hashes of the known words in ascending order, and which word each one is.
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, at: np.ndarray, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, given in the order of their hashes, which belong at ``at``."""
        # Many words to a call, marked as ready-made words, cost half of one call each.
        calls = [words[k:k + WORDS_A_CALL] for k in range(0, len(words), WORDS_A_CALL)]
        ids, lengths = [self.ids], []
        for call in calls:
            found = self.tokenizer.encode(call, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(call)))
        self.slots = np.insert(self.slots, at, len(self.slots) + np.arange(len(words)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])

    def _lookup(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word where its ids start and how many they are; each text's first word."""
        words = split_words(texts)
        coded = pa.array(word_hashes(words)).dictionary_encode()
        hashes, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.hashes) + len(hashes) > self.max_words:
            self._forget()
        # Searching for the hashes in ascending order touches the known ones in a row.
        order = np.argsort(hashes)
        hashes = hashes[order]
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        slots = np.zeros(len(hashes), np.int64)
        slots[known] = self.slots[at[known]]
        if not known.all():
            new = ~known
            slots[new] = len(self.slots) + np.arange(np.count_nonzero(new))
            where = np.zeros(len(hashes), np.int64)
            where[codes] = np.arange(len(codes))
            where = where[order[new]]
            self._learn(at[new], hashes[new], word_strings(
                Words(words.data, words.offsets, words.start[where], words.end[where], words.first)).to_pylist())
        start, length = np.zeros_like(slots), np.zeros_like(slots)
        start[order] = self.ends[slots]
        length[order] = self.ends[slots + 1] - self.ends[slots]
        return start[codes], length[codes], words.first

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of every text."""
        if not self.by_word:
            return np.array([len(x) for x in self._ids([t or "" for t in texts.to_pylist()])], np.int64)
        _, length, first = self._lookup(texts)
        return np.diff(np.concatenate([[0], np.cumsum(length)])[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of every text."""
        if not self.by_word:
            found = self._ids([t or "" for t in texts.to_pylist()])
            return (np.fromiter(itertools.chain(*found), np.uint32),
                    np.array([len(x) for x in found], np.int64))
        start, length, first = self._lookup(texts)
        return self.ids[spread(start, length)], np.diff(np.concatenate([[0], np.cumsum(length)])[first])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task."""
    return TextEncoder(path)


SHARD_FIELDS = ("part int, part_start long, n_tokens long, bits int, doc_ids array<long>, "
                "doc_lengths array<int>, planes binary")
SHARD_COLUMNS = [field.split()[0] for field in SHARD_FIELDS.split(", ")]


class TokenShard(NamedTuple):
    """One row of the shard table, opened."""

    doc_ids: np.ndarray
    ends: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def open(cls, row) -> TokenShard:
        """From a mapping or row with the columns of ``SHARD_FIELDS``."""
        return cls(np.asarray(row["doc_ids"]), np.cumsum(row["doc_lengths"]),
                   WaveletMatrix.from_bytes(row["planes"], row["bits"], row["n_tokens"]))

    def occurrences(self, token: int) -> tuple[np.ndarray, np.ndarray]:
        """The document and the place in it of every occurrence of a token."""
        at = self.matrix.select(token)
        doc = np.searchsorted(self.ends, at, "right")
        return self.doc_ids[doc], at - np.concatenate([[0], self.ends])[doc]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, stop_id: int,
                       id_column: str = "doc_id", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts and write them as a table of shards, in ascending id order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, stop_id).bit_length()
        part, before = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def shard() -> pa.RecordBatch:
            ids, tokens, lengths = zip(*held)
            tokens, lengths = np.concatenate(tokens), np.concatenate(lengths)
            whole = pa.array([0, len(lengths)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before]), pa.array([len(tokens)]),
                pa.array([bits], pa.int32()), pa.ListArray.from_arrays(whole, pa.concat_arrays(ids)),
                pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int32())),
                pa.array([WaveletMatrix.build(tokens, bits).to_bytes()])], SHARD_COLUMNS)

        for batch in text_slices(batches):
            tokens, lengths = encoder.encode(batch.column("text"))
            tokens = np.insert(tokens, np.cumsum(lengths), stop_id)
            held.append((batch.column("id"), tokens.astype(np.uint16 if bits <= 16 else np.uint32), lengths + 1))
            if sum(len(x[1]) for x in held) >= shard_tokens:
                yield shard()
                before += sum(len(x[1]) for x in held)
                held = []
        if held:
            yield shard()

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), "text") \
        .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, SHARD_FIELDS).write.option("compression", "zstd").parquet(path)


def open_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard table with each shard's ``start``: the number of ids in all earlier ones.

    Only the totals of the written partitions, a row each, are summed in one place.
    """
    shards = spark.read.schema(SHARD_FIELDS).parquet(path)
    ordered = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("_n")) \
        .select("part", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_before"))
    return shards.join(F.broadcast(parts), "part") \
        .withColumn("start", F.col("_before") + F.col("part_start")).drop("_before")


def document_index(shards: DataFrame) -> DataFrame:
    """Unpack opened shards into ``doc_id, start, n_tokens, ids_crc32`` of every document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            shard = TokenShard.open(row)
            data = memoryview(shard.matrix.values().astype("<u4")).cast("B")
            begins = np.concatenate([[0], shard.ends[:-1]])
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), shard.ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins),
                 pa.array(shard.ends - begins), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in text_slices(batches):
            length, docs = np.unique(encoder.lengths(batch.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(docs)], ["n_tokens", "n_docs"])

    return docs.select("text").mapInArrow(count, "n_tokens long, n_docs long") \
        .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def length_report(histogram: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """Answers for every context limit that some document reaches exactly, and for any other in ``limits``.

    ``docs_longer`` and ``tokens_longer`` count what is longer than the limit,
    ``tokens_kept`` is the corpus total when texts are cut there, ``docs_share`` the
    share of documents that fit, so the q-quantile is the first limit reaching q. A limit
    that no document reaches exactly has ``n_docs`` 0. Without documents there are no rows.
    The window sees one row per distinct length or limit, not per document.
    """
    after = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    asked = histogram.sparkSession.createDataFrame([(int(n), 0) for n in limits], "n_tokens long, n_docs long")
    lengths = histogram.union(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    tokens = F.col("n_tokens") * F.col("n_docs")
    longer = F.coalesce(F.sum("n_docs").over(after), F.lit(0))
    tokens_longer = F.coalesce(F.sum(tokens).over(after), F.lit(0))
    docs = F.sum("n_docs").over(everywhere)
    return lengths.withColumn("_docs", docs).select(
        F.col("n_tokens").alias("context_limit"), "n_docs", longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        (F.sum(tokens).over(everywhere) - tokens_longer + longer * F.col("n_tokens")).alias("tokens_kept"),
        (1 - longer / F.nullif("_docs", F.lit(0))).alias("docs_share")).where("docs_share IS NOT NULL")
