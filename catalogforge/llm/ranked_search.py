"""The best documents for each of many word queries, ranked by how rare and frequent their terms are.

A first pass counts, over all documents, how many hold each query term. The second pass
indexes the documents shard by shard and answers all queries on each shard:

1. Term at a time: the postings of rare terms are short, so their scores are summed up into
   one list of documents.
2. Document at a time: that list then counts as a single term beside the frequent ones.
   Blocks of documents are visited in order, and a block is skipped when the most that its
   terms can add stays below the score of the last place.

A task keeps its best documents from shard to shard and returns ``k`` a query at most; the
final ranking merges these. Queries reach the tasks in blocks of bounded size, each of
which is one more pass over the documents.

Only A-Z is lowered; terms are runs of letters and digits, every character beyond ASCII
included. NULL and wordless documents match nothing and do not count; neither do such
queries. Repeated queries with an id of their own are answered each, fully repeated ones
once. Equal scores rank by id, missing ids last. Without documents or queries the result
is empty. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.llm.texts import ALNUM, LOWER, Words, split_words, spread, text_slices, word_hashes
from catalogforge.operators.ranking import rank_within

QUERY_CHARS = 4_000_000
SHARD_BYTES = 8 << 20
#: A term is frequent if one document in so many of a shard holds it.
FREQUENT = 16
#: Documents in a block that is skipped or scored as a whole, and blocks scored at once.
BLOCK = 64
AT_ONCE = 8
#: Stands for a missing id, which no document has as its own.
NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of queries: the distinct ``terms`` in order, and the terms of query ``i``."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    term: np.ndarray


class Shard(NamedTuple):
    """Scores of the query terms in a run of documents.

    ``ids`` ascend. Rare term ``t`` has the postings from ``first[t]`` to ``first[t + 1]``;
    ``row[t]`` is the place of a frequent one in ``frequent``, else -1. ``most`` holds what
    each frequent term adds at most in each block of documents.
    """

    ids: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    score: np.ndarray
    row: np.ndarray
    frequent: np.ndarray
    most: np.ndarray


def _query_blocks(queries: DataFrame, id_column: str, block_chars: int) -> Iterator[Queries]:
    ids, texts, held = [], [], 0

    def block() -> Queries:
        words = split_words(pa.array(texts, pa.string()), ALNUM, LOWER)
        terms, term = np.unique(word_hashes(words), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(words.first))
        pairs = np.unique(np.stack([owner, term]), axis=1)
        return Queries(list(ids), terms, np.searchsorted(pairs[0], np.arange(len(ids) + 1)), pairs[1])

    for name, text in queries.select(id_column, "text").where("text IS NOT NULL").distinct().toLocalIterator():
        ids.append(name)
        texts.append(text)
        held += len(text)
        if held >= block_chars:
            yield block()
            ids, texts, held = [], [], 0
    if texts:
        yield block()


def _postings(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and number of occurrences, in this order, of all words that are terms."""
    hashes, texts = word_hashes(words), len(words.first) - 1
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(texts), np.diff(words.first))
    keys, times = np.unique(at[known] * texts + text[known], return_counts=True)
    return *np.divmod(keys, max(texts, 1)), times


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in them, and the number of documents that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = shared.value, np.zeros(len(shared.value) + 2, np.int64)
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALNUM, LOWER)
            term, _, _ = _postings(words, known)
            totals[:-2] += np.bincount(term, minlength=len(known))
            totals[-2:] += np.count_nonzero(np.diff(words.first)), len(words.start)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["term", "n"])

    found = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """What an occurrence of a term is worth; rare terms are worth more."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def index_shard(ids: np.ndarray, texts: pa.Array, terms: np.ndarray, weights: np.ndarray,
                documents: int, total_words: int) -> Shard:
    """Score the terms in each text and sort them into rare and frequent ones."""
    order = np.argsort(ids, kind="stable")
    words = split_words(texts.take(pa.array(order)), ALNUM, LOWER)
    term, doc, times = _postings(words, terms)
    length = np.diff(words.first) * 50 * documents // max(total_words, 1) + 50
    score = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    listed = np.diff(first)
    common = np.flatnonzero(listed * FREQUENT > len(ids))
    row = np.full(len(terms), -1)
    row[common] = np.arange(len(common))
    blocks = -(-len(ids) // BLOCK)
    frequent = np.zeros((len(common), blocks * BLOCK), np.int64)
    entries = spread(first[common], listed[common])
    frequent[row[term[entries]], doc[entries]] = score[entries]
    return Shard(ids[order], first, doc, score, row, frequent, frequent.reshape(len(common), blocks, BLOCK).max(axis=2))


def best_in_shard(shard: Shard, terms: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's documents into the ``k`` best so far: highest score, then lowest id."""
    rows = shard.row[terms]
    rare, rows = terms[rows < 0], rows[rows >= 0]
    begin = shard.first[rare]
    entries = spread(begin, shard.first[rare + 1] - begin)
    summed = np.zeros(shard.frequent.shape[1], np.int64)
    np.add.at(summed, shard.doc[entries], shard.score[entries])
    most = summed.reshape(-1, BLOCK).max(axis=1) + shard.most[rows].sum(axis=0)

    # The sums alone already tell how high the last place will be at least.
    last = max(scores[k - 1] if len(scores) >= k else 1, np.partition(summed, -k)[-k] if len(summed) >= k else 1, 1)
    blocks = np.flatnonzero(most >= last)
    while len(blocks):
        now, blocks = blocks[:AT_ONCE], blocks[AT_ONCE:]
        docs = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        total = summed[docs] + shard.frequent[rows[:, None], docs].sum(axis=0)
        good = np.flatnonzero(total >= last)
        if len(good):
            ids, scores = np.concatenate([ids, shard.ids[docs[good]]]), np.concatenate([scores, total[good]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(scores) == k:
                last = max(last, scores[-1])
                blocks = blocks[most[blocks] >= last]
    return ids, scores


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join slices into shards of about ``SHARD_BYTES`` of text."""
    held, size = [], 0
    for batch in text_slices(batches, max_bytes=SHARD_BYTES):
        if held and size + batch.nbytes > SHARD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "item_id",
                  id_column: str = "doc_id", query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query.

    A query's id keeps its name and type. Only scores above 0 rank.
    """
    spark, kind = docs.sparkSession, queries.schema[query_id].dataType
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), "text")
    answers = spark.createDataFrame([], f"query long, doc_id long, score long, rank int, name {kind.simpleString()}")
    for block in _query_blocks(queries, query_id, query_chars):
        documents, total_words, holding = _statistics(docs, block.terms)
        shared = spark.sparkContext.broadcast((block._replace(ids=[]), term_weights(documents, holding)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, documents=documents, total_words=total_words
                   ) -> Iterator[pa.RecordBatch]:
            asked, weights = shared.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(asked.first) - 1)
            for table in _shards(batches):
                ids = table["doc_id"].fill_null(NO_ID).to_numpy()
                shard = index_shard(ids, table["text"].combine_chunks(), asked.terms, weights, documents, total_words)
                for query, found in enumerate(best):
                    terms = asked.term[asked.first[query]:asked.first[query + 1]]
                    best[query] = best_in_shard(shard, terms, k, *found)
            for query, (ids, scores) in enumerate(best):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                    ["query", "doc_id", "score"])

        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, name {kind.simpleString()}")
        found = rank_within(docs.mapInArrow(search, "query long, doc_id long, score long"), ["query"],
                            [F.desc("score"), F.asc_nulls_last("doc_id")], k)
        answers = answers.unionByName(found.join(F.broadcast(names), "query"))
    return answers.select(F.col("name").alias(query_id), "rank", "doc_id", "score")
