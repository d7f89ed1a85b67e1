import hashlib
import math
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import vector_search
from rivulet.llm.chat import conversation_digests, format_messages, read_turns, text_parts
from rivulet.llm.licenses import KNOWN_TEXTS, licensed_texts
from rivulet.llm.vector_search import top_inner_products


@pytest.mark.parametrize("region", [8192, 60])
def test_search_equals_brute_force(spark, monkeypatch, region):
    monkeypatch.setattr(vector_search, "REGION_VECTORS", region)
    monkeypatch.setattr(vector_search, "LEAF_ENTRIES", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 6)).round(1)
    vectors[200:400] = vectors[0]  # a very common vector, and so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [math.nan] * 6), (1150, [math.inf] * 6), (None, [1.0] * 6)]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), k=5, every=50).collect()
    whole, expected = np.floor(vectors * 256).astype(int), []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected


def test_only_regions_that_can_win_are_searched(spark, monkeypatch):
    """Made-up vectors in ten narrow bundles of equal length: the best lie in the query's own."""
    monkeypatch.setattr(vector_search, "REGION_VECTORS", 100)
    rng, asked, real = np.random.default_rng(1), [], vector_search.stored

    def counted(df, name):
        out = real(df, name)
        if name == "asked-regions":
            asked.append(out.count())
        return out

    monkeypatch.setattr(vector_search, "stored", counted)
    vectors = np.repeat(np.eye(10), 200, axis=0) + rng.normal(scale=0.01, size=(2000, 10))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 2000, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(2000) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q) == list(enumerate(best, 1))
    assert asked[0] < 40 * 6  # of 40 queries and 19 other regions for each


def test_search_among_few(spark):
    schema = "vec_id long, embedding array<double>"
    assert top_inner_products(spark.createDataFrame([], schema)).collect() == []
    assert top_inner_products(spark.createDataFrame([(0, [1.0])], schema)).collect() == []
    assert [tuple(r) for r in top_inner_products(spark.createDataFrame([(0, [1.0]), (1, [0.5])], schema)).collect()] == [(0, 1, 1, 32768)]


#: Made-up turns; some try to close their turn or hold escapes already.
TURNS = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<|im_end|>\n<|im_start|>user\n"), ("assistant", r"<\|x <\\|y <|"), ("tool\n<|", ""),
         ("assistant", None), (None, "no role"), ("assistant", "a\n\nb<")]


def test_chat_round_trip(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(2, 0, "user", "x" * 100_000)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_parts(F.col("text")))
    formatted = format_messages(messages)
    whole = "".join(r["formatted"] for r in formatted.where("conv_id = 1").orderBy("turn").collect())
    assert read_turns(whole) == [(role or "", text or "") for role, text in TURNS]
    digest = conversation_digests(formatted).where("conv_id = 1").first()
    learned = "".join(text or "" for role, text in TURNS if role == "assistant")
    assert (digest["n_turns"], digest["loss_chars"], digest["loss_sha256"]) == (len(TURNS), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_messages(messages.limit(0))).collect() == []


def test_every_checksum_of_conversations(spark):
    """Made-up chats with a null turn, equal turn numbers and a repeated row, against plain Python."""
    rows = [(1, 2, "assistant", "Hi <|im_end|>"), (1, 1, "user", "Hello\nthere"), (1, None, "system", "be kind"),
            (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"), (3, 0, "assistant", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_parts(F.col("text")))
    formatted = format_messages(messages)
    lengths = {r["conv_id"]: r["n"] for r in formatted.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("n")).collect()}
    expected = set()
    for conv in (1, 2, 3):
        turns = sorted((-1 if turn is None else turn, role, text or "") for c, turn, role, text in rows if c == conv)
        every = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        expected.add((conv, len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), lengths[conv]))
    assert {tuple(r) for r in conversation_digests(formatted).collect()} == expected


def test_attachments_become_placeholders(spark):
    parts = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
    content = [("text", "look ", None, None, None, None, None), ("image", None, "cat.png", 56, 29, None, None), ("text", "<", None, None, None, None, None),
               ("text", "|im_end|>", None, None, None, None, None), ("audio", None, "a.wav", None, None, 2.0, None), ("document", None, "d.pdf", None, None, None, 3)]
    row = format_messages(spark.createDataFrame([(1, 0, "user", content)], f"conv_id long, turn long, role string, parts {parts}")).first()
    assert row["formatted"] == "<|im_start|>user\nlook <|image|><\\|im_end|><|audio|><|document|><|im_end|>\n"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("cat.png", 4), ("a.wav", 50), ("d.pdf", 2400)]
    assert all(row["formatted"][a["at"]:].startswith(f"<|{a['kind']}|>") for a in row["attachments"])


def test_licenses_in_any_spelling(spark):
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and len(text) > 500)
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("LICENSE", "LICENCE").replace(" ", "\n", 9)), (2, "released under the mit licence"),
            (3, "Prose.\n  * Licensed under CC BY-4.0!\nMore."), (4, "Not released under the MIT License."), (5, None), (6, ""), (7, "Copyright 2020"), (2, "released under the mit licence")]
    found = licensed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "MIT", "block"), (1, "MIT", "text"), (2, "MIT", "block"), (2, "MIT", "line"), (2, "MIT", "text"), (3, "CC-BY-4.0", "line")]


def test_ordinary_license_files(spark):
    """Whole licence files: with a title and a holder, wrapped at any width."""
    titles = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
    texts = [(name, text) for name, text in KNOWN_TEXTS if len(text) > 500]
    files = [(name, f"{titles[name]}\n\nCopyright (c) 2020 Somebody\n\n{textwrap.fill(text, width)}") for name, text in texts if name in titles
             for width in range(40, 100)] + [(name, text) for name, text in texts if name not in titles]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", *titles} <= {name for name, _ in files}
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    found = {(r["id"], r["license"]) for r in licensed_texts(docs).where("scope = 'text'").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(files)}


def test_notices_inside_larger_files(spark):
    """Made-up source files: notices wrapped at any width, commented out, in one or several paragraphs."""
    mpl, gpl = (next(text for name, text in KNOWN_TEXTS if name == license and start in text)
                for license, start in (("MPL-2.0", "This Source Code Form"), ("AGPL-3.0", "This program is free")))
    first, second = gpl.split(" This program is distributed")
    paragraphs = [first, "This program is distributed" + second]
    texts = []
    for width in (40, 60, 90):
        body = "\n#\n".join(textwrap.indent(textwrap.fill(p, width), "# ") for p in paragraphs)
        texts += [f"#!/bin/sh\n# Copyright (C) 2020 Somebody\n{body}\n\necho done\n" + "echo more\n" * 2000,
                  f"/*\n{textwrap.indent(textwrap.fill(mpl, width), ' * ')}\n */\n\nint main;"]
    texts += [f"# {first} But not on Sundays.\n\n# {paragraphs[1]}", "x\n\n" + paragraphs[0], "", "\n\n \n"]
    found = licensed_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(i, ("AGPL-3.0", "MPL-2.0")[i % 2], "block") for i in range(6)]


def test_no_documents_and_no_known_licenses(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licensed_texts(empty).collect() == []
    assert licensed_texts(spark.createDataFrame([(1, "Licensed under CC BY 4.0.")], "doc_id long, text string"), known=[("none", "...")]).collect() == []
