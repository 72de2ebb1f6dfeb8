"""Group documents whose sets of word shingles are nearly the same.

1. Every document gets a MinHash signature, cut into bands; documents that agree in a
   whole band are candidates. Documents with equal sets count as one from here on.
2. Candidates are verified in sequence (Bayesian LSH): signatures are compared a batch at
   a time, and a pair is dropped as soon as the chance that its similarity reaches the
   threshold, given the matches so far, falls below a chosen miss probability.
3. What is left is compared exactly on the full sets, and links form components.

A group of near copies would give a pair for every two members. So the first rounds only
propose, for each document of a bucket, its most promising partner in another component;
once groups have grown together, a last round takes the sets along and compares every
remaining pair between different components where its members meet. Large buckets are
compared in blocks, spread over many tasks.

NULL, empty and wordless texts have no shingles and link to nothing. Ids may be missing or
shared by different texts: rows are told apart by id and text together, and only rows that
repeat both are one document. An empty table gives an empty result. Only the id
and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.operators.components import connected_components
from catalogforge.sources.staging import staged
from catalogforge.llm.texts import (LOWER, mix, split_words, spread, text_slices, window_hashes,
                                    word_hashes)

BANDS = 26
ROWS = 5
#: Most members of a bucket that one block holds.
BLOCK = 512
PROPOSALS = 2

_SEED = np.random.default_rng(20)
_FACTORS = _SEED.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _SEED.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as hashes, and where each text's begin.

    A text of fewer words than ``size`` has its whole sequence as its one shingle.
    """
    words = split_words(texts, rewrite=LOWER)
    hashes, count = word_hashes(words), np.diff(words.first)
    found = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts = [found]
    for length in range(1, size + 1):
        rows = np.flatnonzero(count >= size if length == size else count == length)
        if len(rows):
            windows = count[rows] - length + 1
            starts = spread(words.first[rows], windows)
            parts.append((window_hashes(hashes, length)[starts], np.repeat(rows, windows)))
    values, text = (np.concatenate(x) for x in zip(*parts))
    # Equal shingles of one text, and only those, get equal keys.
    coded = pa.array(mix(values + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    fresh = codes > np.concatenate([[-1], np.maximum.accumulate(codes)[:-1]])[:len(codes)]
    values, text = values[fresh], text[fresh]
    order = np.argsort(text, kind="stable")
    return values[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures, a row per text; texts without shingles have no row."""
    begins = first[:-1][np.diff(first) > 0]
    high = (values >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(begins), BANDS * ROWS), np.uint32)
    for k in range(out.shape[1] if len(begins) else 0):
        out[:, k] = np.minimum.reduceat(high * _FACTORS[k] + _OFFSETS[k], begins)
    return out


def least_matches(threshold: float, miss: float, batch: int, length: int) -> list[int]:
    """After each batch, the fewest matches that leave a pair in the race.

    With every similarity equally likely beforehand, the chance that it reaches the
    threshold after ``m`` matches in ``n`` is that of at most ``m`` successes in ``n + 1``.
    """
    out = []
    for n in range(batch, length + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def row_key(id_column: str = "doc_id") -> Column:
    """A number for each pair of id and text."""
    return F.xxhash64(F.col(id_column).cast("long"), "text")


def _long_lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _band_keys(docs: DataFrame, size: int) -> DataFrame:
    """``id, doc_id, n_shingles``, two sums that tell sets apart, and a key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingles(batch.column("text"), size)
            filled = np.diff(first) > 0
            sums = np.zeros((2, len(filled)), np.uint64)
            if filled.any():
                for row, terms in enumerate((values, mix(values))):
                    sums[row, filled] = np.add.reduceat(terms, first[:-1][filled])
            bands = signatures(values, first).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("doc_id"), pa.array(np.diff(first)), *(pa.array(s.view(np.int64)) for s in sums),
                 _long_lists(keys.ravel(), np.concatenate([[0], np.cumsum(filled * BANDS)]))],
                ["id", "doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return docs.mapInArrow(
        sign, "id long, doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``id, signature, shingles`` (in ascending order)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingles(batch.column("text"), size)
            signed = signatures(values, first)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([row.tobytes() for row in signed], pa.binary()),
                 _long_lists(values[np.lexsort((values.view(np.int64), text))], first)],
                ["id", "signature", "shingles"])

    return docs.mapInArrow(sign, "id long, signature binary, shingles array<long>")


def _survivors(signed: np.ndarray, component: np.ndarray, least: list[int], batch: int) -> np.ndarray:
    """Matches of every pair of different components that no batch has ruled out, else 0."""
    size = len(signed)
    matches = np.zeros((size, size), np.uint8)
    live = component[:, None] != component[None, :]
    for step, needed in enumerate(least):
        for column in signed[:, step * batch:(step + 1) * batch].T:
            matches += column[:, None] == column[None, :]
        live &= matches >= needed
        if not live.any():
            break
    return np.where(live, matches, 0)


def _signatures(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def _propose(blocks: DataFrame, threshold: float, miss: float) -> DataFrame:
    """For each member of a block its most promising partner in another component, as ``a, b``."""
    length = BANDS * ROWS
    least = least_matches(threshold, miss, BANDS, length)

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        matches = _survivors(_signatures(block), block.column("component").to_numpy(), least, BANDS)
        # Likely links go to the member with most of them, so that groups form stars.
        likely = matches >= threshold * length
        appeal = np.where(likely, length + 1 + likely.sum(axis=0), matches)
        b = appeal.argmax(axis=1)
        a = np.flatnonzero(appeal[np.arange(len(ids)), b])
        return pa.table({"a": np.minimum(ids[a], ids[b[a]]), "b": np.maximum(ids[a], ids[b[a]])})

    return blocks.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _link_rest(blocks: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links between different components, from an exact look at every pair still in the race.

    A pair is compared in the first band it shares. Of the links that join the same
    components one is returned.
    """
    least = least_matches(percent / 100, miss, BANDS, BANDS * ROWS)

    def compare(block: pa.Table) -> pa.Table:
        ids, component, signed = (block.column("id").to_numpy(), block.column("component").to_numpy(),
                                  _signatures(block))
        a, b = np.nonzero(np.triu(_survivors(signed, component, least, BANDS)))
        for band in range(block.column("band")[0].as_py()):
            columns = slice(band * ROWS, (band + 1) * ROWS)
            fresh = (signed[a, columns] != signed[b, columns]).any(axis=1)
            a, b = a[fresh], b[fresh]
        lists = block.column("shingles").combine_chunks()
        codes = lists.flatten().dictionary_encode()
        held, codes = np.zeros(len(codes.dictionary), bool), codes.indices.to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        size = np.diff(ends, prepend=0)
        linked = []
        for row, partners in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
            held[codes[ends[row] - size[row]:ends[row]]] = True
            count = size[partners]
            shared = np.add.reduceat(held[codes[spread(ends[partners] - count, count)]],
                                     np.cumsum(count) - count, dtype=np.int64)
            held[:] = False
            near = partners[100 * shared >= percent * (size[row] + count - shared)]
            linked.append(np.stack([np.full(len(near), row), near]))
        a, b = np.concatenate([np.zeros((2, 0), int), *linked], axis=1)
        _, one = np.unique(np.sort(np.stack([component[a], component[b]]), axis=0), axis=1, return_index=True)
        return pa.table({"a": ids[a[one]], "b": ids[b[one]]})

    return blocks.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))

    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-5,
                    id_column: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, row_key``: one kept document per component.

    Documents are linked when their sets share at least ``percent`` of their union. The
    component is named by its smallest id, which is the one kept. ``row_key`` finds the row again.
    """
    docs = docs.select(row_key(id_column).alias("id"), F.col(id_column).cast("long").alias("doc_id"), "text")
    signed = staged(_band_keys(docs, shingle_words), "signed")
    same = ["n_shingles", "sum_a", "sum_b"]
    # Documents without an id come last.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    classes = staged(signed.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min("id").alias("class"), F.min(rank).alias("first")), "classes")
    distinct = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    banded = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = staged(banded.join(crowded, "bucket"), "buckets")
    sets = staged(_sets(docs.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]),
                        shingle_words), "sets")

    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    links = None
    component = sets.select("id", F.col("id").alias("component"))
    for turn in range(PROPOSALS + 1):
        labelled = buckets.join(component, "id")
        # A bucket that lies in one component has nothing left to say.
        open_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b")) \
            .where("_a <> _b").select("bucket")
        blocks = labelled.join(open_buckets, "bucket", "left_semi") \
            .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")) \
            .where((F.col("own") != F.col("other")) | (F.col("members") <= BLOCK)) \
            .select("bucket", "band", "id", "component", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")) \
            .join(sets if turn == PROPOSALS else sets.select("id", "signature"), "id")
        if turn == PROPOSALS:
            found = _link_rest(blocks, percent, miss)
        else:
            found = _confirm(staged(_propose(blocks, percent / 100, miss), "pairs"), sets, percent)
        stars = connected_components(found if links is None else links.union(found))
        links = stars.select(F.col("id").alias("a"), F.col("component").alias("b"))
        component = sets.select("id").join(stars, "id", "left") \
            .select("id", F.coalesce("component", "id").alias("component"))

    linked = staged(classes.join(component.select(F.col("id").alias("class"), "component"), "class")
                    .select("class", "component", "first"), "linked")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    named = classes.join(linked.select("class", "component").join(heads, "component"), "class", "left") \
        .select(*same, F.coalesce("head", "first").alias("head"))
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("head.id") == F.col("id"), F.lit(True)).alias("kept"), F.col("id").alias("row_key"))
