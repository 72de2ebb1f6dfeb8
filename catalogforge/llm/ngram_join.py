"""Find every pair of documents whose sets of word n-grams are similar, without comparing all pairs.

Documents with equal sets form a class and are handled as one. Two sets can only be similar
if they share most of what either holds, so they meet early in any fixed order of n-grams:

1. In the order of their hashes, the first part of a set must already hold several n-grams
   that other sets have there too. Sets without them are similar to none and drop out.
2. The others sort their n-grams rare first. N-grams that no other set has come foremost
   and match nothing; what remains of the prefix leads a set to its possible partners.
3. Sets that share prefix n-grams, directly or in a chain, meet in one task, or in blocks
   of bounded size. A very long chain meets at each of its prefix n-grams instead, where a
   pair is taken up only at the first n-gram it shares. Every pair passes filters on its lengths,
   on the place of its first shared n-gram and on what the rest can share at most; the
   pairs left are compared in full, once each.

A task returns the number of links of each set and one root per group, never the pairs.

NULL, empty and wordless texts have no n-grams and link to nothing. Ids may be missing or
repeated: each row stands for itself. An empty table gives an empty result. Only the id
and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.llm.near_duplicates import row_key, shingles
from catalogforge.llm.texts import mix, spread, text_slices
from catalogforge.operators.components import connected_components
from catalogforge.sources.staging import staged

#: Most sets, and most n-grams in them, that meet in half a block.
BLOCK_SETS = 1024
BLOCK_NGRAMS = 2_000_000
#: A chain of more parts than this meets at its prefix n-grams.
MOST_PARTS = 32
FILTER_WORDS = 1 << 20
#: Parts of the n-grams by which the rests of two sets are compared.
CELLS = 16
#: One n-gram in so many is asked for in common before a set is looked at more closely.
SPARE = 20

SET = ["n_shingles", "sum_a", "sum_b"]


def least_shared(count: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """How many n-grams a set of ``count`` shares at least with any similar one."""
    return F.ceil(count * percent / 100) if isinstance(count, Column) else -(-count * percent // 100)


def _expected(count: np.ndarray | Column) -> np.ndarray | Column:
    return F.ceil(count / SPARE) if isinstance(count, Column) else -(-count // SPARE)


def _lists(values: np.ndarray, count: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()),
                                    pa.array(values.view(np.int64)))


def _ngram_sets(docs: DataFrame, size: int, percent: int | None = None) -> DataFrame:
    """``row, doc_id``, the set's size and two sums that tell sets apart, and its ``ngrams``.

    With ``percent`` only the first n-grams by hash are listed: enough for any similar set
    to have ``_expected`` of them among its own first ones.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingles(batch.column("text"), size)
            count = np.diff(first)
            sums = np.zeros((2, len(count)), np.uint64)
            if len(values):
                for row, terms in enumerate((values, mix(values))):
                    sums[row, count > 0] = np.add.reduceat(terms, first[:-1][count > 0])
            taken = count
            if percent:
                taken = count - least_shared(count, percent) + _expected(count)
                values = values[np.lexsort((values, np.repeat(np.arange(len(count)), count)))]
                values = values[spread(first[:-1], taken)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(count),
                 *(pa.array(s.view(np.int64)) for s in sums), _lists(values, taken)],
                ["row", "doc_id", *SET, "ngrams"])

    return docs.mapInArrow(
        sign, "row long, doc_id long, n_shingles long, sum_a long, sum_b long, ngrams array<long>")


def _shared_ngrams(sets: DataFrame) -> DataFrame:
    """``id, ngram, sets``: the n-grams that more than one set lists, and how many do."""
    listed = sets.select("id", F.explode("ngrams").alias("ngram"))
    return listed.join(listed.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1"), "ngram")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with their shared n-grams rare first and the length of the ``prefix`` that counts.

    The n-grams that only one set has would stand before all others; they are left out, so
    a set keeps ``alone`` of them as a number and its prefix is that much shorter.
    """
    ordered = _shared_ngrams(sets).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("found"))
    alone = F.col("n_shingles") - F.size("found")
    return sets.drop("ngrams").join(ordered, "id").select(
        "id", "members", "n_shingles", alone.alias("alone"), F.col("found.ngram").alias("ngrams"),
        (F.col("n_shingles") - least_shared(F.col("n_shingles"), percent) + 1 - alone).cast("int").alias("prefix")) \
        .where("prefix > 0")


def _groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each of ``size`` nodes' group under the links ``a, b``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def similar_pairs(block: pa.Table, percent: int) -> np.ndarray:
    """The pairs of rows of a block with similar sets, as two rows of positions.

    A block names the n-gram at which its sets meet in ``ngram``, or none if they meet
    nowhere else. Where it joins two parts of a larger group, only pairs across count.
    """
    count, alone, part = (block.column(c).to_numpy() for c in ("n_shingles", "alone", "part"))
    lists = block.column("ngrams").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    codes, held = coded.indices.to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    begin, prefix = np.cumsum(held) - held, np.minimum(block.column("prefix").to_numpy(), held).astype(np.int64)
    place = block.column("ngram")[0].as_py()
    only = None if place is None else pc.index(coded.dictionary, place).as_py()

    owner = np.repeat(np.arange(len(held)), held)
    cells = np.bincount(owner * CELLS + codes % CELLS, minlength=len(held) * CELLS).reshape(-1, CELLS)
    heads, at = codes[spread(begin, prefix)], np.cumsum(prefix) - prefix
    step = np.arange(len(heads)) - np.repeat(at, prefix)
    across = block.column("low")[0] != block.column("high")[0]

    unknown = np.int64(1) << 30
    rank, inside, found = np.full(len(coded.dictionary), unknown), np.zeros(len(coded.dictionary), bool), []
    for row in range(len(held) - 1):
        own = heads[at[row]:at[row] + prefix[row]]
        rank[own] = np.arange(len(own))
        begun = at[row + 1]
        # The first shared n-gram of each later set: its place here, then its place there.
        first = np.minimum.reduceat((rank[heads[begun:]] << 32) + step[begun:], at[row + 1:] - begun)
        rank[own] = unknown
        here, there = first >> 32, first & 0xFFFFFFFF
        b = np.flatnonzero(here < unknown)
        here, there, b = here[b], there[b], b + row + 1
        fits = (100 * np.minimum(count[row], count[b]) >= percent * np.maximum(count[row], count[b]))
        if across:
            fits &= part[b] != part[row]
        if only is not None:
            fits &= own[here] == only
        rest = np.minimum(held[row] - here, held[b] - there)
        most = np.minimum(rest, np.minimum(cells[row], cells[b]).sum(axis=1))
        b = b[fits & (100 * most >= percent * (count[row] + count[b] - most))]
        if not len(b):
            continue
        inside[codes[begin[row]:begin[row] + held[row]]] = True
        shared = np.add.reduceat(inside[codes[spread(begin[b], held[b])]], np.cumsum(held[b]) - held[b], dtype=np.int64)
        inside[codes[begin[row]:begin[row] + held[row]]] = False
        b = b[100 * shared >= percent * (count[row] + count[b] - shared)]
        found.append(np.stack([np.full(len(b), row), b]))
    return np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)


def _meet(sets: DataFrame) -> DataFrame:
    """The sets at every ``place`` where they meet partners, in blocks of bounded size."""
    prefixes = sets.select("id", F.size("ngrams").alias("held"), F.explode(F.slice("ngrams", 1, F.col("prefix"))).alias("ngram"))
    least = prefixes.groupBy("ngram").agg(F.min("id").alias("least"))
    chains = connected_components(prefixes.join(least, "ngram").select(F.col("id").alias("a"), F.col("least").alias("b")))

    def weight(places: DataFrame, key: str) -> DataFrame:
        return places.groupBy(key).agg(F.count("*").alias("sets"), F.ceil(F.greatest(
            F.count("*") / BLOCK_SETS, F.sum("held") / BLOCK_NGRAMS)).cast("int").alias("parts")).where("sets > 1")

    members = sets.select("id", F.size("ngrams").alias("held")).join(chains, "id")
    members = staged(members.join(weight(members, "component"), "component"), "chains")
    whole = members.where(F.col("parts") <= MOST_PARTS) \
        .select("id", "parts", F.col("component").alias("place"), F.lit(None).cast("long").alias("ngram"))
    apart = prefixes.join(members.where(F.col("parts") > MOST_PARTS).select("id"), "id")
    apart = apart.join(weight(apart, "ngram"), "ngram").select("id", "parts", F.col("ngram").alias("place"), "ngram")
    return whole.union(apart).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}) \
        .drop("parts", "other").join(sets, "id")


def _probable(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose key is in ``wanted``, and a few others, without moving any.

    The keys wanted are marked in a bitmap of at most ``FILTER_WORDS`` words. Where these are
    too many for it, most rows pass, and the exact join behind has more to do.
    """
    word = F.pmod("row", F.lit(FILTER_WORDS)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("row", 58).cast("int"))
    bitmap = wanted.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0) \
        .select(*rows.columns)


def ngram_join(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    Documents are linked when their sets share at least ``percent`` of their union.
    ``n_links`` counts all documents linked to this one, copies included; ``component_id``
    is the smallest id that links lead to.
    """
    docs = docs.select(row_key(id_column).alias("row"), F.col(id_column).cast("long").alias("doc_id"), "text")
    signed = staged(_ngram_sets(docs, shingle_words, percent), "signed")
    classes = staged(signed.where("n_shingles > 0").groupBy(*SET).agg(
        F.count("*").alias("members"), F.min("doc_id").alias("least"), F.min("row").alias("row"),
        F.first("ngrams").alias("ngrams")).withColumn("id", F.monotonically_increasing_id()), "classes")

    common = _shared_ngrams(classes).groupBy("id").agg(F.count("*").alias("common"))
    close = staged(classes.drop("ngrams").join(common, "id")
                   .where(F.col("common") >= _expected(least_shared(F.col("n_shingles"), percent))), "close")
    # The row key finds the texts again; the sums make sure of the set.
    texts = _probable(docs, close).join(close.select("row"), "row")
    sets = staged(_ngram_sets(texts, shingle_words).dropDuplicates(SET)
                  .join(close.select(*SET, "id", "members"), SET).select("id", "members", "n_shingles", "ngrams"), "sets")

    def compare(block: pa.Table) -> pa.Table:
        ids, members = block.column("id").to_numpy(), block.column("members").to_numpy()
        a, b = similar_pairs(block, percent)
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, members[b])
        np.add.at(links, b, members[a])
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[_groups(a, b, len(ids))[linked]]})

    ordered = staged(_rare_first(sets, percent), "ordered")
    found = staged(_meet(ordered).groupBy("place", "ngram", "low", "high")
                   .applyInArrow(compare, "id long, links long, root long"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = staged(classes.drop("ngrams", "row").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
                    .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"), "linked")
    heads = linked.groupBy("component").agg(F.min("least").alias("head"))
    return signed.drop("ngrams").join(linked.join(heads, "component").drop("least"), SET, "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id"),
        (F.coalesce("members", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
