"""Score text quality with a regularised quadratic discriminant.

Each text becomes a few statistics, transformed to be roughly bell-shaped. Each class is a
Gaussian with its own covariance, shrunk towards the pooled variances so that it stays
invertible with few examples. The Cholesky factors are kept, and a score is the logistic of
the difference of the two log densities plus the class odds.

NULL, empty and wordless texts have statistics of 0 and are scored like any other. With
fewer than two examples of a class every score is the share of good examples, or 0.5
without any. Repeated documents get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.llm.line_rules import NOT_NEWLINE, UPPER, LETTER, repeated_words
from catalogforge.llm.texts import NOT_SPACE, split_words, text_slices, word_hashes

_BYTES = np.arange(256)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
STOPS = np.isin(_BYTES, np.frombuffer(b".,;:?", np.uint8))
CRIES = _BYTES == ord("!")
BEYOND_ASCII = _BYTES >= 0x80
MARKS = (_BYTES > 32) & ~LETTER & ~DIGIT & ~STOPS & ~CRIES & ~BEYOND_ASCII


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for every text."""
    words = split_words(texts)
    count, length = np.diff(words.first), words.end - words.start
    hashes = word_hashes(words)

    def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[edges])

    def chars(table: np.ndarray) -> np.ndarray:
        return total(table[words.data], words.offsets)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.sqrt(part / np.maximum(whole, 1))

    visible, letters = chars(NOT_SPACE), chars(LETTER)
    closes = STOPS[words.data[words.end - 1]] if len(length) else length
    mean = total(length, words.first) / np.maximum(count, 1)
    spread = total(length.astype(np.float64) ** 2, words.first) / np.maximum(count, 1) - mean ** 2
    return np.stack([
        np.log1p(count), np.log1p(mean), np.log1p(np.maximum(spread, 0)),
        share(chars(MARKS), visible), share(chars(CRIES), visible), share(chars(STOPS), visible),
        share(chars(DIGIT), visible), share(chars(UPPER), letters), share(chars(BEYOND_ASCII), visible),
        share(total(closes, words.first), count),
        share(total(repeated_words(hashes, words.first), words.first), count),
        share(total(length == 1, words.first), count),
        np.log1p(count / (1 + chars(~NOT_NEWLINE))),
    ], axis=1)


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors and log determinants of the bad and the good class."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_odds: float

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, labelled: tuple[int, int], shrinkage: float = 0.1,
            floor: float = 1e-3) -> Discriminant:
        """Learn from the examples ``x``, drawn from ``labelled`` bad and good ones."""
        groups = [x[~good], x[good]]
        sizes = [len(g) for g in groups]
        share = labelled[1] / sum(labelled) if sum(labelled) else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        log_odds = float(np.log(share / (1 - share)))
        if min(sizes) < 2:
            many = x.shape[1]
            return cls(np.zeros((2, many)), np.zeros((2, many, many)), np.zeros(2), log_odds)
        means = np.stack([g.mean(axis=0) for g in groups])
        scatter = [np.cov(g, rowvar=False) for g in groups]
        pooled = np.diag((1 - share) * np.diag(scatter[0]) + share * np.diag(scatter[1]) + floor)
        # Few examples lean on the pooled variances more.
        weights = [shrinkage + (1 - shrinkage) * x.shape[1] / (x.shape[1] + n) for n in sizes]
        factors = [np.linalg.cholesky((1 - w) * s + w * pooled) for w, s in zip(weights, scatter)]
        return cls(means, np.stack([np.linalg.inv(f) for f in factors]),
                   np.array([2 * np.log(np.diag(f)).sum() for f in factors]), log_odds)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance that each row belongs to the good class."""
        bad, good = (-0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d
                     for m, w, d in zip(self.means, self.whiten, self.log_dets))
        return 1 / (1 + np.exp(-np.clip(good - bad + self.log_odds, -500, 500)))


def document_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``doc_id, statistics`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = text_statistics(batch.column("text"))
            ends = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))],
                ["doc_id", "statistics"])

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(measure, "doc_id long, statistics array<double>")


def fit_quality(statistics: DataFrame, labels: DataFrame, most_examples: int = 20_000) -> Discriminant:
    """Learn from ``labels(doc_id, good)``.

    Means and covariances come from about ``most_examples`` of each class at most, the class
    odds from all labels.
    """
    known = statistics.join(labels.where("good IS NOT NULL").dropDuplicates(["doc_id"]), "doc_id")
    counts = {bool(good): n for good, n in known.groupBy("good").count().collect()}
    spot = F.pmod(F.xxhash64(F.lit("example"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    taken = [known.where((F.col("good") == good) & (spot < most_examples / n)).select("good", "statistics")
             for good, n in counts.items()]
    labelled = counts.get(False, 0), counts.get(True, 0)
    rows = taken[0].union(taken[1]).toArrow() if len(taken) == 2 else None
    if rows is None:
        many = text_statistics(pa.array([""])).shape[1]
        return Discriminant.fit(np.zeros((len(counts), many)), np.array(list(counts), bool), labelled)
    x = rows["statistics"].combine_chunks().flatten().to_numpy()
    return Discriminant.fit(x.reshape(rows.num_rows, -1), rows["good"].to_numpy().astype(bool), labelled)


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score``: from 0 to 1, higher for better text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(x) if len(x) else np.zeros(0))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
