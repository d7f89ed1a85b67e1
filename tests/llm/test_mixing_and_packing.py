import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import mixed, n_words, shared_targets, with_copies
from rivulet.llm.packing import packed
from tests.llm.rows import SCHEMA, corpus, words


def test_targets_pass_on_what_a_small_source_cannot_give():
    assert shared_targets([100, 100, 10], [3, 1, 2], 1.5, 2) == pytest.approx([200, 95, 20])
    assert shared_targets([0, 0], [1, 1], 1.5, 2) == [0, 0]


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, "hot" if i % 3 else ("a", None)[i % 2], "m", "q", 7) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3001, None, None, "a", "m", "q", 7)], SCHEMA)
    mix = with_copies(docs, weights=(3, 1, 2), share=1.5)
    assert mix.columns == [*docs.columns, "mix_1"]
    taken, target = Counter(), {}
    for row in mix.collect():
        assert 0 <= row["mix_1"]["copies"] <= 2 and row["mix_1"]["size"] == len(words(row["text"]))
        taken[row["source"]] += row["mix_1"]["copies"] * row["mix_1"]["size"]
        target[row["source"]] = row["mix_1"]["target"]
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert sorted(mix.select("doc_id", "mix_1").collect()) == sorted(with_copies(docs, (3, 1, 2), 1.5).select("doc_id", "mix_1").collect())


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    expected = sum(row["mix_1"]["copies"] for row in with_copies(docs, (1,), 1.2).collect())
    out = mixed(docs, weights=(1,), share=1.2)
    assert out.columns == docs.columns and out.count() == expected
    assert mixed(docs.limit(0), weights=(1,)).collect() == []


def test_sequences_hold_every_piece_without_conflicts(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = packed(docs, n_words(F.col("text")), F.xxhash64("text"), capacity=100, per_source=2).collect()
    assert Counter((r["id"], r["size"]) for r in found) == Counter(
        (i, min(100, len(words(t)) - at)) for i, t, *_ in rows for at in range(0, len(words(t)), 100))
    total = sum(len(words(t)) for _, t, *_ in rows)
    others = {source: 1 - sum(len(words(row[1])) for row in rows if row[3] == source) / total for source in {row[3] for row in rows}}
    by_id = {(row[0], row[1]): row for row in rows}
    bins = defaultdict(list)
    for r in found:
        bins[r["shard"], r["bin"]].append(r)
    for held in bins.values():
        assert sum(r["size"] for r in held) <= 100
        sure = [next(row for key, row in by_id.items() if key[0] == r["id"]) for r in held if r["id"] not in (None, 5)]
        assert len({row[1] for row in sure}) == len(sure)
        assert all(n <= math.ceil(2 / others[source] ** 2) for source, n in Counter(row[3] for row in sure).items())
    # No two sequences of one shard would fit into one, were it not for conflicts.
    assert len(bins) <= 1.5 * sum(r["size"] for r in found) / 100 + len(rows) / 4
    assert packed(docs.limit(0), n_words(F.col("text")), F.xxhash64("text")).collect() == []


def test_sequences_are_full_with_one_source(spark):
    rng = random.Random(1)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("only").alias("source"), F.lit(1).alias("one")).join(
        spark.createDataFrame([(i, int(10 ** rng.uniform(0.5, 3.5))) for i in range(6000)], "doc_id long, size long"), "doc_id")
    found = packed(docs, F.col("size"), F.col("doc_id")).agg(F.sum("size"), F.count_distinct("shard", "bin")).first()
    assert found[0] / found[1] > 0.9 * 4096
