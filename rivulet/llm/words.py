"""Words of Arrow string batches as flat numpy arrays.

A word is a run of characters other than space and the controls U+0009 to
U+000D. These are single bytes in UTF-8, so words are found and hashed on the
raw bytes of a whole batch at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this size; their arrays take some fifty times as much memory.
SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over their whole range (a bijection)."""
    x = np.asarray(x, np.uint64) + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse."""
    both = np.full((2, n), [[_BASE], [_BASE_INVERSE]], np.uint64)
    both[:, 0] = 1
    np.cumprod(both, axis=1, out=both)
    return both[0], both[1]


class Texts:
    """A slice of texts with the byte positions of their words.

    ``offsets`` has the start of each text in ``data`` and the end of the
    last; ``starts`` and ``ends`` bound every word, and ``first_word`` has the
    index of each text's first word (and the number of words at the end).
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.in_word = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.r_[False, self.in_word[:-1]] & ~edge[:-1]
        after = np.r_[self.in_word[1:], False] & ~edge[1:]
        self.starts = np.flatnonzero(self.in_word & ~before[:len(self.data)])
        self.ends = np.flatnonzero(self.in_word & ~after[:len(self.data)]) + 1
        self.first_word = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged in ``flags`` each text has."""
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return np.diff(total[self.offsets])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes.
        ``fold_case`` takes A-Z as a-z."""
        power, inverse = powers(1 << max(16, len(self.data).bit_length()))
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data]
        codes *= power[:len(codes)]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return self.hashes(self.starts, self.ends, fold_case)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring entries, in order."""
    if len(hashes) < length:
        return hashes[:0]
    last = len(hashes) - length + 1
    out = hashes[:last].copy()
    for i in range(1, length):
        out = mix(out) + hashes[i:i + last]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` has about ``most`` bytes in each slice
    (one text at least), which bounds the memory of array work on it."""
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset + 1:sizes.offset + len(sizes) + 1]
    begin, base = 0, ends[0] - len(sizes[0].as_buffer() or b"") if len(ends) else 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, base + most, "right")))
        yield batch.slice(begin, end - begin)
        begin, base = end, ends[end - 1]


class Remembered:
    """Row numbers for distinct byte strings, so that work on a word is done
    once per Python worker and not once per occurrence.

    ``compute`` gets the byte strings that are new and appends one row for
    each to a store of its own; ``forget`` empties that store. Both happen in
    step: after ``most`` distinct strings everything is forgotten, which
    bounds the memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], None], forget: Callable[[], None], most: int = 1 << 20):
        self.compute, self.forget, self.most = compute, forget, most
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows_of(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        keys, first, inverse = np.unique(texts.hashes(starts, ends, fold_case), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self.keys, self.rows = self.keys[:0], self.rows[:0]
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            data = texts.data.tobytes()
            self.compute([data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            self.rows = np.insert(self.rows, at[~known], len(self.keys) + np.arange(len(new)))
            self.keys = np.insert(self.keys, at[~known], keys[~known])
            at = np.searchsorted(self.keys, keys)
        return self.rows[at][inverse]
