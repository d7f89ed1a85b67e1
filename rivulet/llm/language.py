"""Language identification with a linear-chain conditional random field.

Each word has features: its bytes in runs of two to four, those at its ends
marked as such (affixes), and the word itself (lexicon). Learned weights score
a word for each language, learned transitions score a change of language, and
forward-backward gives each word's probabilities within its text, also where
the text switches languages. A text's language is that of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import free_name
from rivulet.llm.words import Remembered, Texts, mix, slices

UNKNOWN = "und"
FEATURE_BITS = 17
NO_FEATURE = 1 << FEATURE_BITS
RUNS = (2, 3, 4)
#: The model learns from at most so many texts of each language, and from a stretch of so many characters of a longer one.
TEXTS_PER_LANGUAGE, LONGEST_TEXT = 150, 10_000
#: Training joins stretches of so many words from texts of different languages.
LEAST_STRETCH, MOST_STRETCH = 5, 60
CHUNK_WORDS, ROUNDS, RATE = 8_192, 6, 0.3
#: Messages are scaled once in so many words, before they can underflow.
SCALE_EVERY = 16


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers by byte, with ``NO_FEATURE`` where a run would leave its
    word, and the place at which each word begins."""
    text = np.frombuffer(b"".join(b"\x02" + w.lower() + b"\x03" for w in words), np.uint8)
    ends = np.cumsum([len(w) + 2 for w in words])
    starts = np.r_[0, ends[:-1]]
    left = np.repeat(ends, np.diff(np.r_[0, ends])) - np.arange(len(text))
    numbers = np.full((len(RUNS) + 1, len(text)), NO_FEATURE, np.int64)
    code = text.astype(np.uint64)
    for n in range(2, max(RUNS) + 1):
        code = (code[:-1] << np.uint64(8)) + text[n - 1:]
        if n in RUNS:
            number = mix(code + (np.uint64(n) << np.uint64(40))) >> np.uint64(64 - FEATURE_BITS)
            numbers[RUNS.index(n), :len(code)] = np.where(left[:len(code)] >= n, number, NO_FEATURE)
    whole = Texts(pa.array([text.tobytes().decode()])).hashes(starts, ends)
    numbers[-1, starts] = whole >> np.uint64(64 - FEATURE_BITS)
    return numbers, starts


def chain(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of words in a row, up to a
    factor for each word.

    ``scores`` (words x labels) and ``transitions`` are logarithms; ``first``
    marks words that begin a text, to which nothing carries over. The row is
    cut into blocks that are worked on side by side: first each block's
    product, then the messages between blocks, then those within them.
    """
    n, k = scores.shape
    length = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // length)
    emit, fresh = np.ones((blocks * length, k)), np.ones(blocks * length, bool)
    np.exp(scores - scores.max(axis=1, keepdims=True), out=emit[:n])
    fresh[:n] = first
    emit = np.ascontiguousarray(emit.reshape(blocks, length, k).swapaxes(0, 1))
    begins = [np.flatnonzero(column) for column in fresh.reshape(blocks, length).T]
    steps = np.exp(transitions - transitions.max())

    product = np.tile(np.eye(k), (blocks, 1, 1))
    for i in range(length):
        carried = (product.reshape(-1, k) @ steps).reshape(blocks, k, k)
        carried[begins[i]] = product[begins[i]].sum(axis=2, keepdims=True)
        product = carried * emit[i][:, None, :]
        if i % SCALE_EVERY == 0:
            product /= product.sum(axis=(1, 2), keepdims=True)
    product /= product.sum(axis=(1, 2), keepdims=True)
    entering, leaving = np.full((blocks, k), 1 / k), np.full((blocks, k), 1 / k)
    for b in range(1, blocks):
        message = entering[b - 1] @ product[b - 1]
        entering[b] = message / message.sum()
        message = product[-b] @ leaving[-b]
        leaving[-b - 1] = message / message.sum()
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for i in range(length):
        carried = entering @ steps
        carried[begins[i]] = 1
        entering = np.multiply(carried, emit[i], out=forward[i])
        j = length - 1 - i
        backward[j] = leaving
        ahead = leaving * emit[j]
        leaving = ahead @ steps.T
        leaving[begins[j]] = ahead[begins[j]].sum(axis=1, keepdims=True)
        if i % SCALE_EVERY == 0:
            entering /= entering.sum(axis=1, keepdims=True)
            leaving /= leaving.sum(axis=1, keepdims=True)
    return tuple(x.swapaxes(0, 1).reshape(-1, k)[:n] for x in (forward, backward))


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def switched_text(texts: list[list[bytes]], labels: list[int], random: np.random.Generator) -> tuple[list[bytes], np.ndarray]:
    """All words of ``texts`` in stretches that alternate at random between them."""
    stretches = []
    for words, label in zip(texts, labels):
        at = 0
        while at < len(words):
            n = int(random.integers(LEAST_STRETCH, MOST_STRETCH))
            stretches.append((words[at:at + n], label))
            at += n
    order = random.permutation(len(stretches))
    return [w for i in order for w in stretches[i][0]], np.repeat([stretches[i][1] for i in order], [len(stretches[i][0]) for i in order])


class LanguageModel:
    def __init__(self, languages: list[str]):
        self.languages = languages
        k = len(languages)
        self.weights, self.transitions = np.zeros((NO_FEATURE + 1, k), np.float32), np.zeros((k, k))

    def scores(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(sum(self.weights[row] for row in numbers), starts)

    def learn(self, texts: list[list[bytes]], labels: list[int]) -> LanguageModel:
        """Fit weights and transitions by stochastic gradient (AdaGrad) on the
        likelihood of the labels of switched text."""
        words, truth = switched_text(texts, labels, np.random.default_rng(0))
        k = len(self.languages)
        seen_w, seen_t = np.full(self.weights.shape, 1e-6, np.float32), np.full((k, k), 1e-6)
        chunks = []
        for at in range(0, len(words), CHUNK_WORDS):
            chunks.append((*features(words[at:at + CHUNK_WORDS]), truth[at:at + CHUNK_WORDS]))
        for _ in range(ROUNDS):
            for numbers, starts, label in chunks:
                scores = self.scores(numbers, starts).astype(float)
                forward, backward = chain(scores, self.transitions, np.arange(len(label)) == 0)
                off = np.eye(k)[label] - marginals(forward, backward)
                spread = np.repeat(off, np.diff(np.r_[starts, numbers.shape[1]]), axis=0)
                step = np.stack([sum(np.bincount(row, spread[:, i], len(self.weights)) for row in numbers) for i in range(k)], axis=1)
                step /= len(label)
                step[NO_FEATURE] = 0
                seen_w += step ** 2
                self.weights += RATE * step / np.sqrt(seen_w)
                ahead = backward[1:] * np.exp(scores[1:] - scores[1:].max(axis=1, keepdims=True))
                pairs = forward[:-1, :, None] * np.exp(self.transitions) * ahead[:, None, :]
                expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                found = np.bincount(label[:-1] * k + label[1:], minlength=k * k).reshape(k, k)
                step = (found - expected) / len(label)
                seen_t += step ** 2
                self.transitions += RATE * step / np.sqrt(seen_t)
        return self


class Labeller:
    """Applies a model to batches of texts; distinct words are scored once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()
        self.remembered = Remembered(self.score_new, self.forget)

    def forget(self) -> None:
        self.scores, self.letters = np.zeros((0, len(self.model.languages)), np.float32), np.zeros(0, bool)

    def score_new(self, words: list[bytes]) -> None:
        self.scores = np.concatenate([self.scores, self.model.scores(*features(words))])
        self.letters = np.r_[self.letters, [has_letter(w.decode()) for w in words]]

    def words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability for each language, and whether it has a letter."""
        rows = self.remembered.rows_of(texts, texts.starts, texts.ends)
        lettered = self.letters[rows]
        scores = np.where(lettered[:, None], self.scores[rows], 0).astype(float)
        first = np.zeros(len(rows), bool)
        first[texts.first_word[:-1][np.diff(texts.first_word) > 0]] = True
        return (marginals(*chain(scores, self.model.transitions, first)) if len(rows) else scores), lettered

    def texts(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (mean probability over the words) of each text."""
        if not self.model.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        texts = Texts(column)
        each, lettered = self.words(texts)
        total = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each * lettered[:, None], axis=0)])
        shares = np.diff(total[texts.first_word], axis=0)
        n = np.diff(np.r_[0, np.cumsum(lettered)][texts.first_word])
        best = shares.argmax(axis=1)
        score = np.clip(shares.max(axis=1) / np.maximum(n, 1), 0, 1)
        return [self.model.languages[b] if m else UNKNOWN for b, m in zip(best, n)], score


def learn_languages(docs: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang") -> LanguageModel:
    """A model of the languages in ``docs``, fitted on at most
    ``TEXTS_PER_LANGUAGE`` texts of each that ``learn_from`` allows (all, if it is
    not given). Without labelled texts the model knows no language."""
    usable = (docs if learn_from is None else docs.where(learn_from)).where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull() & F.col(id_column).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE).select("id")
    ids = sorted(row["id"] for row in chosen.collect())
    room = F.greatest(F.length(text_column) - LONGEST_TEXT, F.lit(0)) + 1
    stretch = F.substr(text_column, F.pmod(F.xxhash64(F.col(id_column)), room).cast("int") + 1, F.lit(LONGEST_TEXT))
    sample = usable.where(F.col(id_column).isin(ids)).select(F.col(id_column), F.col(lang_column), stretch).collect()
    sample.sort(key=lambda row: tuple(map(str, row)))
    if not sample:
        return LanguageModel([])
    languages = sorted({lang for _, lang, _ in sample})
    texts = [[w.encode() for w in text.split() if has_letter(w)] for _, _, text in sample]
    return LanguageModel(languages).learn(texts, [languages.index(lang) for _, lang, _ in sample])


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang`` (a language of the
    model, or ``und`` for a text that is null or has no letter) and ``score``
    from 0 to 1. Only the text decides. If ``docs`` has a column ``language``,
    the new one is called ``language_1`` and so on."""
    name = free_name(docs, "language")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for whole in batches:
            for batch in slices(whole, text_column):
                lang, score = labeller.texts(batch.column(text_column))
                yield batch.append_column(name, pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"]))

    added = T.StructField(name, T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, added]))
