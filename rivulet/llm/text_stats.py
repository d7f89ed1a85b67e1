"""Counts that describe the make-up of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.llm.words import Texts, mix, runs_of, slices

#: Words in a window that counts as repeated when a text has it again.
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words")
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_words(texts: Texts) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in it."""
    n = len(texts.starts)
    of_text = np.repeat(np.arange(len(texts)), np.diff(texts.first_word))
    windows = runs_of(texts.word_hashes(), WINDOW_WORDS)
    within = of_text[:len(windows)] == of_text[WINDOW_WORDS - 1:][:len(windows)]
    places = np.flatnonzero(within)
    _, inverse, count = np.unique(mix(windows[places] ^ mix(of_text[places])), return_inverse=True, return_counts=True)
    again = places[count[inverse] > 1]
    edges = np.bincount(again, minlength=n + 1)[:n + 1] - np.bincount(again + WINDOW_WORDS, minlength=n + 1)[:n + 1]
    covered = np.r_[0, np.cumsum(np.cumsum(edges)[:n] > 0)]
    return np.diff(covered[texts.first_word])


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line of it."""
    data = texts.data
    begins = np.r_[False, data == 0x0A][:len(data)]
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(data)][:len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    word_bytes = np.r_[0, np.cumsum(texts.in_word)]
    filled = word_bytes[ends] > word_bytes[starts]
    starts, ends = starts[filled], ends[filled]
    of_text = np.searchsorted(texts.offsets, starts, "right") - 1
    _, first = np.unique(mix(texts.hashes(starts, ends) ^ mix(of_text)), return_index=True)
    return np.bincount(of_text, minlength=len(texts)) - np.bincount(of_text[first], minlength=len(texts))


def echoed_words(texts: Texts) -> np.ndarray:
    """Words of each text that equal the word before them."""
    words = texts.word_hashes()
    same = np.r_[False, words[1:] == words[:-1]][:len(words)]
    same[texts.first_word[:-1][np.diff(texts.first_word) > 0]] = False
    return np.diff(np.r_[0, np.cumsum(same)][texts.first_word])


def text_counts(column: pa.Array) -> pa.StructArray:
    texts = Texts(column)
    character = (texts.data & 0xC0) != 0x80
    counts = (np.diff(texts.first_word), texts.per_text(texts.in_word & character), texts.per_text(IS_SYMBOL[texts.data]),
              repeated_lines(texts), repeated_words(texts), echoed_words(texts))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], COUNTS)


def with_text_counts(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the counts of each text:
    words, their characters, symbols, lines that repeat an earlier one,
    words in repeated windows, and words that equal the one before. A null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_column):
                yield batch.append_column(name, text_counts(batch.column(text_column)))

    added = T.StructField(name, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, added]))
