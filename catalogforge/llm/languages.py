"""Tell a text's language by how few bits each language's model needs for it.

Each language predicts every byte from the bytes before it (prediction by partial
matching): the longest context in which the byte was seen gives its probability, and an
escape probability is paid for each longer context in which it was not. Once trained, the
counts are frozen. The price of a byte is then a sum of terms: one for each of its contexts
that the language knows, and one more where the byte was seen after it. Only terms that
exist are stored, so every language keeps all of its contexts, however rare it is.

Texts that are NULL or hold no letter get ``und`` and score 0, as does everything when
there is nothing to learn from. Ties go to the language that sorts first. ``lang_pred``
and ``score`` replace columns of the same name; all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.llm.texts import LOWER, spread, text_bytes, text_slices

UNKNOWN = "und"
#: Bytes of context.
ORDER = 4
#: The border of a text is symbol 0, a byte of value ``b`` is symbol ``b + 1``.
SYMBOLS = 257
SYMBOL_BITS = 9
#: The price of a byte that a language has never seen, besides its escapes.
UNSEEN_BITS = 8


class Terms(NamedTuple):
    """What windows of one length add to the price of their last byte.

    ``windows`` ascend; window ``i`` owns the entries of ``language`` and ``bits`` from
    ``first[i]`` up to ``first[i + 1]``. A context alone is the window that ends in the border.
    """

    windows: np.ndarray
    first: np.ndarray
    language: np.ndarray
    bits: np.ndarray


class LanguageModel(NamedTuple):
    """Frozen statistics: the terms for each length of context, from none to ``ORDER``."""

    languages: list[str]
    terms: list[Terms]

    @property
    def bits(self) -> np.ndarray:
        """``bits[language, context, symbol]`` after every known context; large, for inspection only."""
        found = []
        for depth, terms in enumerate(self.terms):
            contexts = terms.windows[terms.windows & _window_mask(0) == 0]
            windows = contexts[:, None] + np.arange(1, SYMBOLS)
            found.append(prices(windows.ravel(), self, depth).reshape(*windows.shape, -1))
        return np.moveaxis(np.concatenate(found), 2, 0)


def _window_mask(depth: int) -> int:
    """Selects a byte and ``depth`` bytes of its context."""
    return (1 << SYMBOL_BITS * (depth + 1)) - 1


def _before(symbols: np.ndarray, offsets: np.ndarray, back: int) -> np.ndarray:
    """The symbol ``back`` places before each one; the border symbol where the text starts."""
    out = np.zeros_like(symbols)
    out[back:] = symbols[:-back]
    for step in range(back):
        at = offsets[:-1] + step
        out[at[at < offsets[1:]]] = 0
    return out


def _windows(texts: pa.Array) -> np.ndarray:
    """Each byte with its context as one number: the byte lowest, the nearest context byte next."""
    data, offsets = text_bytes(texts)
    symbols = LOWER[data].astype(np.int64) + 1
    total = symbols.copy()
    for back in range(1, ORDER + 1):
        total |= _before(symbols, offsets, back) << (SYMBOL_BITS * back)
    return total


def _sample(docs: DataFrame, id_column: str, label: str, per_language: int) -> DataFrame:
    """About ``per_language`` whole texts of each language, drawn by a hash of the id."""
    known = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy(label).count().collect()
    if not counts:
        return known.limit(0)
    share = F.create_map(*[x for name, n in counts for x in (F.lit(name), F.lit(min(1.0, per_language / n)))])
    spot = F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000)) / 1_000_000
    return known.where(spot < share[F.col(label)])


def train_languages(docs: DataFrame, label: str = "lang", id_column: str = "doc_id",
                    per_language: int = 2000) -> LanguageModel:
    """Count the contexts in about ``per_language`` labelled texts of each language and freeze the prices."""
    sample = _sample(docs, id_column, label, per_language).select(F.col(label).alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            coded = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(coded.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(coded.indices, code))
                window, n = np.unique(_windows(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(window), pa.array(n)], ["lang", "window", "n"])

    rows = sample.mapInArrow(count, "lang string, window long, n long").groupBy("lang", "window") \
        .agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    lang = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    return freeze(languages, lang, rows["window"].to_numpy(), rows["n"].to_numpy())


def freeze(languages: list[str], lang: np.ndarray, window: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Work out the terms of every byte's price from window counts."""
    many, terms = len(languages), []
    shorter, before = np.zeros(0, np.int64), np.zeros(0)
    for depth in range(ORDER + 1 if many else 0):
        # A key is a window in one language; keys ascend by window.
        keys, place = np.unique((window & _window_mask(depth)) * many + lang, return_inverse=True)
        seen = np.bincount(place, n)
        windows, owner = np.divmod(keys, many)
        contexts, place = np.unique((windows & ~_window_mask(0)) * many + owner, return_inverse=True)
        kinds = np.bincount(place)
        total = np.bincount(place, seen) + kinds
        escape, price = -np.log2(kinds / total), -np.log2(seen / total[place])
        if depth:
            rest = before[np.searchsorted(shorter, (windows & _window_mask(depth - 1)) * many + owner)]
        else:
            rest = UNSEEN_BITS
        # Where the byte was seen, its own price replaces the escape and all that shorter contexts say.
        every, bits = np.concatenate([contexts, keys]), np.concatenate([escape, price - escape[place] - rest])
        order = np.argsort(every)
        windows, owner = np.divmod(every[order], many)
        windows, first = np.unique(windows, return_index=True)
        terms.append(Terms(windows, np.append(first, len(every)), owner.astype(np.int32),
                           bits[order].astype(np.float32)))
        shorter, before = keys, price
    return LanguageModel(list(languages), terms)


def prices(windows: np.ndarray, model: LanguageModel, depth: int = ORDER) -> np.ndarray:
    """Bits that each language needs for the byte of each window, given ``depth`` bytes of context."""
    if depth < 0:
        return np.full((len(windows), len(model.languages)), UNSEEN_BITS, np.float64)
    coded = pa.array(windows & _window_mask(depth)).dictionary_encode()
    distinct, terms = coded.dictionary.to_numpy(), model.terms[depth]
    out = prices(distinct, model, depth - 1)
    for wanted in (distinct & ~_window_mask(0), distinct):
        at = np.minimum(np.searchsorted(terms.windows, wanted), len(terms.windows) - 1)
        rows = np.flatnonzero(terms.windows[at] == wanted)
        begin, end = terms.first[at[rows]], terms.first[at[rows] + 1]
        entries = spread(begin, end - begin)
        out[np.repeat(rows, end - begin), terms.language[entries]] += terms.bits[entries]
    return out[coded.indices.to_numpy()]


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for each text: a row per text."""
    _, offsets = text_bytes(texts)
    coded = pa.array(_windows(texts)).dictionary_encode()
    codes = coded.indices.to_numpy()
    out = np.zeros((len(texts), len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets) > 0)
    if len(filled):
        for k, price in enumerate(np.ascontiguousarray(prices(coded.dictionary.to_numpy(), model).T)):
            out[filled, k] = np.add.reduceat(price[codes], offsets[filled])
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the winner if all languages are equally likely."""
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only texts go to Python, and only the answers come back.
    @F.arrow_udf("lang_pred string, score double")
    def answer(column: pa.Array) -> pa.Array:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        winners, scores = [np.zeros(0, object)], [np.zeros(0)]
        for batch in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], max_bytes=1 << 20):
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.languages:
                lengths = code_lengths(texts, known)
                lead = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000))
                best = np.where(lettered, lengths.argmin(axis=1), best)
                score = np.where(lettered, 1 / lead.sum(axis=1), 0.0)
            winners.append(names[best])
            scores.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(winners), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return docs.select(*kept, answer("text").alias("_answer")).select(*kept, "_answer.lang_pred", "_answer.score")
