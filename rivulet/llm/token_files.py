"""Tokenized corpora as Arrow files of equal-length sequences.

Each file holds batches of fixed-size lists: ``tokens`` (unsigned integers)
and ``mask`` (true where a token is). A memory-mapped reader gets any sequence
without copying or decoding. Documents follow one another in id order, each
with an end token, over the sequences of a file and from file to file; only the
last sequence of a file is filled up, and masked there.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.words import Remembered, Texts, slices
from rivulet.session import new_run_dir

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 64
LETTER, MARK, LATIN_LEAD = 1, 2, 3
CLASS = np.zeros(256, np.uint8)
CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
CLASS[list(b",.;:!?")] = MARK
CLASS[0xC3:0xCA] = LATIN_LEAD  # first bytes of U+00C0 to U+027F
INDEX = "id long, part int, path string, first_token long, n_tokens long"


#: A stretch that the split pattern leaves whole: letters, perhaps after a space.
ONE_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def byte_alphabet() -> dict[int, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 0x100 + i for i, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts by a byte-level BPE of the tokenizers library,
    as ``encode(text, add_special_tokens=False)`` gives them.

    Texts are cut only where the vocabulary's split pattern always cuts, and
    the library encodes each distinct stretch once; for single words that
    needs its model only and not its pattern.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.alphabet = byte_alphabet()
        self.forget()
        self.remembered = Remembered(self.encode_new, self.forget)

    def forget(self) -> None:
        self.ids, self.at = np.zeros(0, self.id_type), np.zeros(1, np.int64)

    def encode_new(self, stretches: list[bytes]) -> None:
        texts = [s.decode() for s in stretches]
        words = {i for i, text in enumerate(texts) if ONE_WORD.fullmatch(text)}
        others = self.tokenizer.encode_batch_fast([t for i, t in enumerate(texts) if i not in words], add_special_tokens=False)
        tokenize, rest = self.tokenizer.model.tokenize, iter(others)
        flat, lengths = [], []
        space = chr(self.alphabet[0x20])
        for i, text in enumerate(texts):
            if i in words:
                written = text.replace(" ", space) if text.isascii() else stretches[i].decode("latin-1").translate(self.alphabet)
                ids = [t.id for t in tokenize(written)]
            else:
                ids = next(rest).ids
            flat += ids
            lengths.append(len(ids))
        self.at = np.r_[self.at, self.at[-1] + np.cumsum(lengths, dtype=np.int64)]
        self.ids = np.r_[self.ids, np.array(flat, self.id_type)]

    def cuts(self, batch: Texts) -> np.ndarray:
        """Where stretches begin: at each text, at a space or line end after a
        visible character, at a punctuation mark after a letter, and at a
        letter after a single line end."""
        data = batch.data
        previous = np.r_[np.zeros(1, np.uint8), data[:-1]][:len(data)]
        letter = CLASS[data] == LETTER
        lead = CLASS[previous] == LATIN_LEAD
        latin = lead & ~((previous == 0xC3) & ((data == 0x97) | (data == 0xB7)))  # these two are signs
        word_end = np.r_[False, (letter | latin)[:-1]][:len(data)]
        visible = (data > 0x20) & (data < 0x7F) | (previous >= 0xC3) & (previous <= 0xDF)
        after_visible = np.r_[False, visible[:-1]][:len(data)]
        begins = ((data == 0x20) | (data == 0x0A)) & after_visible | (CLASS[data] == MARK) & word_end
        line_end = begins & (data == 0x0A)
        begins[1:] |= line_end[:-1] & letter[1:]
        begins[batch.offsets[:-1][np.diff(batch.offsets) > 0]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: pa.Array, end_token: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, an end token after each text, and
        the number of ids of each text."""
        batch = Texts(texts)
        starts = self.cuts(batch)
        rows = self.remembered.rows_of(batch, starts, np.r_[starts[1:], len(batch.data)][:len(starts)])
        sizes = self.at[rows + 1] - self.at[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) - np.repeat(ends - sizes - self.at[rows], sizes)]
        after = np.r_[0, ends][np.searchsorted(starts, batch.offsets)]
        return np.insert(ids, after[1:], self.id_type(end_token)), np.diff(after) + 1


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder for each worker and model, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(model)


class SequenceFile:
    """Writes a run of tokens as batches of equal-length masked sequences."""

    def __init__(self, path: str, id_type: type, length: int):
        self.length, self.waiting, self.id_type = length, np.zeros(0, id_type), id_type
        self.schema = pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(id_type), length), "mask": pa.list_(pa.bool_(), length)})
        files, place = FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(place), recursive=True)
        self.sink = files.open_output_stream(place)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting = np.r_[self.waiting, ids]
        size = self.length * BATCH_SEQUENCES
        whole = len(self.waiting) // size * size
        for begin in range(0, whole, size):
            self.write(self.waiting[begin:begin + size], size)
        self.waiting = self.waiting[whole:]

    def write(self, ids: np.ndarray, n_tokens: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n_tokens)
        lists = [pa.FixedSizeListArray.from_arrays(x, type=t) for x, t in zip((pa.array(ids), mask), self.schema.types)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if n := len(self.waiting):
            self.write(np.r_[self.waiting, np.zeros(-n % self.length, self.id_type)], n)
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str | None = None, model_path: str | None = None, end_token: int = 0,
                      id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` into Arrow files under ``folder`` and return where
    each document lies: ``id, part, path, first_token, n_tokens``, the first token
    counted within the file.

    ``folder`` must be one that all executors and readers share (by default a
    new one in the session's work folder), ``model_path`` a tokenizers file
    (by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``). Files are numbered in
    id order; rows without an id come first, rows that repeat an id follow one
    another. A null text is written as an empty one. A task that runs again
    writes a new file, and only the files named in the result count.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, written = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        encode = encoder(model.value)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, sizes = encode.encode(batch.column("text"), end_token)
                out = out or SequenceFile(path, encode.id_type, length)
                out.append(ids)
                first = written + np.r_[0, np.cumsum(sizes)]
                written = int(first[-1])
                n = batch.num_rows
                yield pa.record_batch({"id": batch.column("id"), "part": pa.array([part] * n, pa.int32()),
                                       "path": pa.array([path] * n), "first_token": pa.array(first[:-1]), "n_tokens": pa.array(sizes)})
        if out:
            out.close()

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, INDEX), "token-index")


class SequenceReader:
    """Random access to the tokens of one file: local files are memory-mapped."""

    def __init__(self, path: str):
        files, place = FileSystem.from_uri(path)
        source = pa.memory_map(place) if files.type_name == "local" else files.open_input_file(place)
        self.batches = pa.ipc.open_file(source)
        self.length = self.batches.schema.field("tokens").type.list_size

    def tokens(self, first: int, n: int) -> np.ndarray:
        size, found = self.length * BATCH_SEQUENCES, []
        while n:
            batch = self.batches.get_batch(first // size)
            ids, mask = (batch.column(c).flatten() for c in ("tokens", "mask"))
            inside = slice(first % size, min(first % size + n, len(ids)))
            if not pc.all(mask[inside]).as_py():
                raise ValueError("tokens beyond the end of the file")
            found.append(ids[inside].to_numpy())
            first, n = first + len(found[-1]), n - len(found[-1])
        return np.concatenate(found) if found else np.zeros(0, np.uint16)


def read_token_checksums(index: DataFrame) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` for each document of an index that
    :func:`write_token_files` returned, from the files themselves: its place
    among the tokens of all files, and the CRC-32 of its ids as little-endian
    unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for where, first, n in zip(*(batch.column(c).to_pylist() for c in ("path", "first_token", "n_tokens"))):
                if where != path:
                    path, reader = where, SequenceReader(where)
                sums.append(zlib.crc32(reader.tokens(first, n).astype("<u4").tobytes()))
            yield pa.record_batch({"id": batch.column("id"), "part": batch.column("part"), "first_token": batch.column("first_token"),
                                   "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})

    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    found = index.mapInArrow(read, "id long, part int, first_token long, n_tokens long, ids_crc32 long")
    return found.join(files, "part").select("id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
