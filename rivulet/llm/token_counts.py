"""Token counts of a byte-fallback piece vocabulary, merged with numpy.

The distinct stretches between spaces of a batch are held as one flat array of
symbols. In each step every stretch merges its pair of lowest rank, all at the
same time; what is left when nothing merges any more is counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import Remembered, Texts, slices

SPACE_MARK = "▁"
NEVER = np.int64(1) << 62


class PieceCounter:
    """Counts the tokens that a sentencepiece BPE model with byte fallback,
    identity normalisation and a leading space gives for each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        reserved = (pieces.is_byte, pieces.is_control, pieces.is_unknown)
        scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.vocab_size())
                  if not any(f(i) for f in reserved)}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores):
            raise ValueError("pieces that hold a space after another character can't be counted by stretches")
        symbols = sorted({*scores, *"".join(scores)})
        number = {piece: i for i, piece in enumerate(symbols)}
        self.size = len(symbols) + 5  # the last four stand for unknown characters of 1 to 4 bytes
        characters = [s for s in symbols if len(s) == 1]
        self.code_points = np.array([ord(s) for s in characters], np.uint32)
        self.symbol_of = np.array([number[s] for s in characters], np.int64)
        self.weight = np.ones(self.size, np.int64)
        self.weight[-4:] = 1, 2, 3, 4
        for s in characters:
            if s not in scores:
                self.weight[number[s]] = len(s.encode())
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [(number[p[:i]] * self.size + number[p[i:]], rank[scores[p]], number[p])
                 for p in scores for i in range(1, len(p)) if p[:i] in number and p[i:] in number]
        pairs.sort()
        self.pairs, self.pair_rank, self.pair_symbol = (np.array(x, np.int64) for x in zip(*pairs))
        # Where a new symbol can merge on at once, before other pairs of its own rank, pairs are merged one by one.
        own_rank = np.full(self.size, -1, np.int64)
        own_rank[[number[p] for p in scores]] = [rank[s] for s in scores.values()]
        self.one_by_one = np.zeros(self.size, bool)
        for side in (self.pairs // self.size, self.pairs % self.size):
            self.one_by_one[side[self.pair_rank <= own_rank[side]]] = True
        self.counts: list[np.ndarray] = []
        self.remembered = Remembered(lambda new: self.counts.append(self.count_stretches(new)), self.counts.clear)

    def count_stretches(self, stretches: list[bytes]) -> np.ndarray:
        texts = [s.decode().replace(" ", SPACE_MARK) for s in stretches]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.code_points, codes), len(self.code_points) - 1)
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        symbols = np.where(self.code_points[at] == codes, self.symbol_of[at], self.size - 5 + n_bytes)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        counts = np.zeros(len(texts), np.int64)
        rank, joined = self.pair_at(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            ended = lowest == NEVER
            counts += np.bincount(owner[ended], self.weight[symbols[ended]], len(counts)).astype(np.int64)

            merged = np.flatnonzero((rank == lowest) & ~ended)
            if not len(merged):
                break
            after_gap = np.r_[True, np.diff(merged) > 1]
            run = np.maximum.accumulate(np.where(after_gap, merged, 0))
            leftmost = np.r_[True, np.diff(owner[merged]) > 0]
            chosen = merged[np.where(self.one_by_one[joined[merged]], leftmost, (merged - run) % 2 == 0)]
            symbols[chosen] = joined[chosen]
            left = ~ended
            left[chosen + 1] = False
            changed = np.cumsum(left)[chosen] - 1
            symbols, owner, rank, joined = symbols[left], owner[left], rank[left], joined[left]
            changed = np.r_[changed, np.maximum(changed - 1, 0)]
            rank[changed], joined[changed] = self.pair_at(symbols, owner, changed)
        return counts

    def pair_at(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of what each place and the next would merge to;
        the rank is ``NEVER`` where they don't."""
        following = np.minimum(places + 1, len(symbols) - 1)
        pair = symbols[places] * self.size + symbols[following]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merges = (self.pairs[at] == pair) & (owner[places] == owner[following]) & (places < following)
        return np.where(merges, self.pair_rank[at], NEVER), self.pair_symbol[at]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        spaced = Texts(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        data = spaced.data
        space = data == 0x20
        # A stretch begins at a space after another character; a written space mark counts as a space.
        ends_mark = np.zeros(len(data), bool)
        ends_mark[2:] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        begins = space & ~np.r_[False, (space | ends_mark)[:-1]]
        begins[spaced.offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        rows = self.remembered.rows_of(spaced, starts, np.r_[starts[1:], len(data)])
        if len(self.counts) > 1:
            self.counts[:] = [np.concatenate(self.counts)]
        total = np.r_[0, np.cumsum(self.counts[0][rows])]
        bounds = np.searchsorted(starts, spaced.offsets)
        return np.where(empty, 0, np.diff(total[bounds]))


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """One counter for each worker and model, kept between tasks."""
    return PieceCounter(model)


def token_counts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    ``model_path`` is a sentencepiece BPE model, by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``. The file is read
    here and sent along, so executors need no copy. Null and empty texts have
    no tokens. Rows without an id and repeated rows are counted like others.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model.value)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.record_batch({"id": batch.column("id"), "n_bytes": n_bytes, "n_tokens": pa.array(counter.count(texts))})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
