"""Clean documents line by line, then reject those that lose too much.

Every line with a word is judged by itself: lists of links, boilerplate, lines of
symbols or capitals, unpunctuated fragments and repeats of an earlier line go. A document
is kept when it passes the counts over the whole text (``base_failed`` is false) and its
remaining lines hold enough of its words.

NULL, empty and wordless texts have counts of 0 and fail. Lines end at ``\\n`` only.
Repeated documents are judged alike. Other columns stay; the columns added here replace
columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogforge.llm.texts import (NOT_SPACE, Words, mix, split_words, text_slices, window_hashes,
                                    word_hashes, word_strings)

RULE_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "n_kept_words long, base_failed boolean, kept boolean, clean_text string")

LEAST_WORDS = 50
REPEAT_WINDOW = 3
#: Largest share of a document's words that its failed lines may hold.
MOST_LOST = 0.5

#: Phrases of page furniture, in any case.
BOILERPLATE = (r"(?i)all rights reserved|cookie (?:policy|settings)|accept cookies|privacy policy|"
               r"terms of (?:use|service)|enable javascript|subscribe to our|sign up for our|"
               r"click here to|skip to (?:main )?content|share (?:this )?on (?:facebook|twitter)|"
               r"licen[cs]ed under|copyright (?:\(c\)|©|\d{4})")

_BYTES = np.arange(256)
SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
SEPARATORS = np.isin(_BYTES, np.frombuffer(b"|>", np.uint8))
NOT_NEWLINE = _BYTES != 10
UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LETTER = UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
#: Bytes a finished line may end in; the last bytes of other scripts' marks count as well.
CLOSING = np.isin(_BYTES, np.frombuffer(b".!?:;,\"')]}", np.uint8)) | (_BYTES >= 0x80)


def _counted(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set before each edge."""
    return np.concatenate([[0], np.cumsum(flags)])[edges]


def _seen_before(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes <= np.concatenate([[-1], np.maximum.accumulate(codes)[:-1]])[:len(codes)]


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Marks words inside windows that their text holds more than once."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = window_hashes(hashes, size)
    inside = np.flatnonzero(text[:len(keys)] == text[len(text) - len(keys):])
    codes = pa.array(_of_text(keys[inside], text[inside])).dictionary_encode().indices.to_numpy()
    again = inside[np.bincount(codes)[codes] > 1] if len(codes) else inside
    marked = np.zeros(len(hashes), bool)
    for step in range(size):
        marked[again + step] = True
    return marked


def failed_lines(lines: Words, n_words: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """The verdict on every line, from the line alone and whether its text had it before."""
    edges = np.stack([lines.start, lines.end])
    size = lines.end - lines.start
    symbols, separators, upper, letters = (
        np.diff(_counted(table[lines.data], edges), axis=0)[0] for table in (SYMBOLS, SEPARATORS, UPPER, LETTER))
    navigation = (separators >= 2) & (separators * 6 >= n_words)
    shouting = (letters >= 20) & (upper * 10 >= letters * 7)
    boilerplate = pc.match_substring_regex(word_strings(lines), BOILERPLATE).to_numpy(zero_copy_only=False)
    # Trailing white space does not hide the closing mark.
    visible = np.flatnonzero(NOT_SPACE[lines.data])
    last = visible[np.searchsorted(visible, lines.end) - 1] if len(visible) else lines.end - 1
    fragment = ~CLOSING[lines.data[last]] & (n_words < 8)
    return repeats | navigation | shouting | boilerplate | fragment | (symbols * 20 > size)


def clean_lines(docs: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """Add the counts, both verdicts and ``clean_text``, the lines that passed."""
    new = StructType.fromDDL(RULE_FIELDS)
    kept_columns = [c for c in docs.columns if c.lower() not in new.names]
    docs = docs.select(*kept_columns)
    added = list(to_arrow_schema(new))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            lines = split_words(batch.column("text"), NOT_NEWLINE)
            in_line = np.diff(np.searchsorted(words.start, np.stack([lines.start, lines.end])), axis=0)[0]
            real = in_line > 0
            in_line = in_line[real]
            lines = Words(lines.data, lines.offsets, lines.start[real], lines.end[real],
                          _counted(real, lines.first))
            text = np.repeat(np.arange(batch.num_rows), np.diff(lines.first))
            repeats = _seen_before(_of_text(word_hashes(lines), text))
            failed = failed_lines(lines, in_line, repeats)

            data, n_words = words.data, np.diff(words.first)
            again = np.diff(_counted(repeated_words(word_hashes(words), words.first), words.first))
            left = np.diff(np.concatenate([[0], np.cumsum(in_line * ~failed)])[lines.first])
            base_failed = (n_words < LEAST_WORDS) | (100 * again > 50 * n_words)

            gone = np.zeros(len(data) + 2, np.int64)
            gone[lines.start[failed]] += 1
            gone[np.minimum(lines.end[failed] + 1, words.offsets[text[failed] + 1])] -= 1
            stays = np.cumsum(gone)[:len(data)] == 0
            clean = pa.LargeStringArray.from_buffers(
                batch.num_rows, pa.py_buffer(_counted(stays, words.offsets).astype(np.int64)),
                pa.py_buffer(data[stays]))
            made = [n_words, np.diff(_counted(NOT_SPACE[data] & (data & 0xC0 != 0x80), words.offsets)),
                    np.diff(_counted(SYMBOLS[data], words.offsets)), np.diff(_counted(repeats, lines.first)),
                    again, left, base_failed, ~base_failed & (left >= (1 - most_lost) * n_words), clean]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept_columns),
                 *((x if isinstance(x, pa.Array) else pa.array(x)).cast(f.type) for x, f in zip(made, added))],
                [*kept_columns, *new.names])

    return docs.mapInArrow(judge, StructType([*docs.schema.fields, *new.fields]))
