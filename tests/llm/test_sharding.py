import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm import sharding
from rivulet.llm.sharding import with_places, write_shards
from tests.llm.rows import SCHEMA, corpus


def check_places(rows, shards):
    """Slots are gapless in each shard; returns the sizes of the shards."""
    held = defaultdict(list)
    for place in rows:
        held[place["shard"]].append(place)
    for places in held.values():
        assert sorted(p["slot"] for p in places) == list(range(len(places)))
    assert set(held) <= set(range(shards))
    return [sum(p["size"] for p in held[s]) for s in range(shards)]


def test_shards_have_equal_sizes_and_keep_copies_together(spark):
    """Made-up rows: sizes over three orders of magnitude, pairs of copies, and one text that a third of all rows have."""
    rng = random.Random(1)
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 2}", int(10 ** rng.uniform(1, 4))) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long")
    placed = with_places(docs, F.col("place"), F.col("text"), shards=6)
    assert placed.columns == ["doc_id", "text", "place", "place_1"]
    found = placed.collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(rows) and all(r["place_1"]["size"] == r["place"] for r in found)
    sizes = check_places([r["place_1"] for r in found], 6)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 6
    shards_of = defaultdict(set)
    for r in found:
        shards_of[r["text"]].add(r["place_1"]["shard"])
    assert len(shards_of.pop("hot")) > 1 and all(len(s) == 1 for s in shards_of.values())
    again = with_places(docs.repartition(5), F.col("place"), F.col("text"), shards=6)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))


@pytest.mark.parametrize("range_rows", [500_000, 20])
def test_odd_rows(spark, monkeypatch, tmp_path, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame(corpus(), SCHEMA)
    placed = with_places(docs, F.octet_length("text"), F.col("text"), shards=3)
    found = placed.collect()
    assert len(found) == docs.count()
    check_places([r["place"] for r in found], 3)
    write_shards(placed, f"{tmp_path}/shards")
    read = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard", "slot").collect()
    assert sorted(map(str, read)) == sorted(str(type(read[0])(doc_id=r["doc_id"], shard=r["place"]["shard"], slot=r["place"]["slot"])) for r in found)


def test_few_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "doc_id long, text string")
    assert with_places(rows.limit(0), F.length("text"), F.col("text")).collect() == []
    assert sorted(r["place"]["size"] for r in with_places(rows, F.length("text"), F.col("text")).collect()) == [0, 0]
