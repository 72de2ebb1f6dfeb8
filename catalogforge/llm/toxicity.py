"""Score toxicity, learning from confirmed toxic texts and unlabelled text only.

Nobody has to confirm that a text is harmless. The risk of calling text harmless is taken
from unlabelled text and corrected by the share of toxic text expected in it (the class
prior). Fitted too well, that corrected risk would turn negative; the non-negative
estimator steps back whenever it does.

The classifier is a logistic regression on which words and beginnings of words a text holds,
among all that are telling in the examples. Beginnings recognise the inflected forms of a
word that the examples lack. NULL and wordless texts get the score of a text without telling
words. Without toxic examples every score is 0. Repeated documents get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.llm.texts import ALNUM, LOWER, split_words, text_slices, word_hashes

#: Lengths of the beginnings taken from longer words, in bytes.
BEGINNINGS = (4, 6)


class ToxicityModel(NamedTuple):
    """Hashes of the telling words in ascending order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        text, hashes = held_words(texts)
        place = word_places(hashes, self.words)
        held = np.unique(np.stack([text[place >= 0], place[place >= 0]]), axis=1)
        total = self.bias + np.bincount(held[0], self.weights[held[1]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def held_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' numbers, ascending, and the hashes of their words and beginnings of words."""
    words = split_words(texts, ALNUM, LOWER)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    owners, hashes = [text], [word_hashes(words)]
    for size in BEGINNINGS:
        longer = words.end - words.start > size
        start = words.start[longer]
        owners.append(text[longer])
        # Marked by its length, a beginning differs from a whole word with the same letters.
        hashes.append(word_hashes(words._replace(start=start, end=start + size)) ^ np.uint64(size))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(hashes)[order]


def word_places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each hash stands in a sorted list; -1 if it is not there."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray], least_texts: int, ratio: float) -> np.ndarray:
    """All words that a ``ratio`` times larger share of the toxic texts holds, in ascending order."""
    words, here = np.unique(np.concatenate(toxic), return_counts=True)
    words, here = words[here >= least_texts], here[here >= least_texts]
    place = word_places(np.concatenate(unlabelled), words)
    there = np.bincount(place[place >= 0], minlength=len(words))
    return words[here / len(toxic) > ratio * (there + 1) / (len(unlabelled) + 1)]


class HeldWords:
    """Which telling words each text of a sample holds: a table of zeros and ones, kept as its ones."""

    def __init__(self, texts: list[np.ndarray], words: np.ndarray):
        place = word_places(np.concatenate(texts), words)
        self.text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[place >= 0]
        self.word = place[place >= 0]
        self.texts, self.words = len(texts), len(words)

    def chances(self, weights: np.ndarray) -> np.ndarray:
        total = np.bincount(self.text, weights[self.word], self.texts) + weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def slope(self, errors: np.ndarray) -> np.ndarray:
        """The mean over all texts of each word's error, and that of the bias."""
        return np.append(np.bincount(self.word, errors[self.text], self.words), errors.sum()) / self.texts


def fit_toxicity(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, least_texts: int = 3,
                 ratio: float = 2.0, penalty: float = 0.02, steps: int = 600, rate: float = 0.05) -> ToxicityModel:
    """Minimise the non-negative risk over the two samples of word sets."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -500.0)
    words = telling_words(toxic, unlabelled, least_texts, ratio)
    positive, mixed = HeldWords(toxic, words), HeldWords(unlabelled, words)
    weights = np.zeros(len(words) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = positive.chances(weights), mixed.chances(weights)
        # Slopes of the logistic loss: toxic called toxic, and both samples called harmless.
        as_toxic = prior * positive.slope(p - 1)
        as_harmless = mixed.slope(u) - prior * positive.slope(p)
        risk = prior * np.log(np.maximum(1 - p, 1e-12)).mean() - np.log(np.maximum(1 - u, 1e-12)).mean()
        slope = as_toxic + as_harmless if risk >= 0 else -as_harmless
        slope[:-1] += penalty / len(toxic) * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(words, weights[:-1], float(weights[-1]))


def word_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, words``: hashes of the distinct words and beginnings of words of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, hashes = held_words(batch.column("text"))
            sets = [np.unique(x) for x in np.split(hashes, np.searchsorted(text, np.arange(1, batch.num_rows)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                    pa.array(np.concatenate(sets).view(np.int64)))], ["doc_id", "words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, words array<long>")


def train_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = 4000,
                   most_unlabelled: int = 12_000) -> ToxicityModel:
    """Learn from bounded samples: texts in ``toxic_ids(doc_id)``, and any texts of ``docs``."""
    spot = F.pmod(F.xxhash64(F.lit("example"), "doc_id"), F.lit(1_000_000)) / 1_000_000

    def sample(rows: DataFrame, most: int) -> list[np.ndarray]:
        drawn = rows.where(spot < most / max(rows.count(), 1))
        sets = word_sets(drawn).toArrow().column("words").combine_chunks()
        words = sets.flatten().to_numpy().view(np.uint64)
        return np.split(words, np.cumsum(sets.value_lengths().to_numpy())[:-1]) if len(sets) else []

    confirmed = docs.join(toxic_ids.distinct(), "doc_id", "left_semi")
    return fit_toxicity(sample(confirmed, most_toxic), sample(docs, most_unlabelled), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """``doc_id, score``: from 0 to 1, higher for texts that are likelier toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), "text") \
        .mapInArrow(score, "doc_id long, score double")
