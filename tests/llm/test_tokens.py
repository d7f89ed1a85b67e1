import os
import random
import zlib

import numpy as np
import pytest

from rivulet.llm.token_counts import token_counts
from rivulet.llm.token_files import read_token_checksums, write_token_files
from tests.llm.rows import SCHEMA, corpus

#: Made up: texts at which a tokenizer could be cut wrongly.
HARD = ["  two  spaces ", "\n\nlines\r\n\ttab", "don't we'll I'M", "▁ mark ▁▁x", "<|endoftext|> <s> </s> <unk>", "ééé ñandú Ωmega 漢字 かな 😀👍🏽", "a" * 5000,
        "12345 6.7e8", "x y z", "×÷ a×b", "!!!???...", "\x00\x01 control", "é combining", " ", "...\n..."]


def texts():
    rng = random.Random(3)
    pieces = [p for h in HARD for p in (h[:40], h[:3])] + [" ", "\n", "the", " and", "ing", "É"]
    return HARD + ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(300)]


@pytest.fixture(scope="module")
def rows():
    return [*corpus(), *((5000 + i, t, "x", "b", "m", "q", 7) for i, t in enumerate(texts()))]


def test_counts_equal_the_library(spark, rows):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = token_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, found)) == sorted(str(type(found[0])(id=i, n_bytes=len((t or "").encode()), n_tokens=len(pieces.encode(t or "")))) for i, t, *_ in rows)


def test_files_hold_the_library_s_tokens(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [row for row in {row[0]: row for row in rows}.values() if row[0] is not None]
    found = read_token_checksums(write_token_files(spark.createDataFrame(rows, SCHEMA), length=64)).orderBy("id").collect()
    start, expected = 0, []
    for i, text, *_ in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_counts(docs).collect() == [] and read_token_checksums(write_token_files(docs)).collect() == []
