import random
import re
from itertools import combinations

import pytest

from rivulet.llm import near_duplicates as module
from rivulet.llm.near_duplicates import first_of_groups, near_duplicates
from tests.llm.rows import SCHEMA, corpus, words


def shingles(text, length):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    if len(found) < length:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + length]) for i in range(len(found) - length + 1)}


def brute_force(rows, length, percent):
    """Each id's smallest reachable id, from all pairs."""
    lowest = {row[0]: row[0] for row in rows if row[0] is not None}
    sets = [(row[0], shingles(row[1], length)) for row in rows if row[0] is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("length, percent", [(5, 80), (3, 85)])
def test_groups_equal_brute_force(spark, length, percent):
    rows = corpus()
    lowest = brute_force(rows, length, percent)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=length, percent=percent).collect()
    assert sorted(map(str, found)) == sorted(map(str, (
        type(found[0])(id=i, n_shingles=len(shingles(text, length)), component_id=lowest.get(i), kept=i is None or lowest[i] == i)
        for i, text, *_ in rows)))


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    lowest = brute_force(rows, 5, 80)
    docs = spark.createDataFrame(rows, SCHEMA)
    left = first_of_groups(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(map(str, [*{i for i, low in lowest.items() if i == low}, None]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == [] and first_of_groups(docs).collect() == []


def test_small_blocks_lose_no_group(spark, monkeypatch):
    monkeypatch.setattr(module, "FAMILY_BLOCK", 7)
    monkeypatch.setattr(module, "LIST_BLOCK", 20)
    rows = corpus()
    lowest = brute_force(rows, 5, 80)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["id"], r["component_id"]) for r in found if r["id"] is not None} == set(lowest.items())


def test_pages_with_one_common_passage_cost_no_more_than_others(spark, monkeypatch):
    """Made-up pages that are mostly one passage each of two: the lists of its hashes
    hold half of all pages, and what the comparisons read grows with the pages."""
    monkeypatch.setattr(module, "LIST_BLOCK", 50)
    rng = random.Random(4)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(2)]
    read = {}
    real = module.close_members
    for n in (400, 1600):
        docs = [(i, f"{passages[i % 2]} " + " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(50))) for i in range(n)]
        made = module.stored(module.sketches(spark.createDataFrame(docs, "id long, text string"), 5), "sketches")
        shared = module.stored(module.shared_hashes(made), "shared")
        led = module.stored(module.leader_pairs(shared, made, 0.8), "led")
        monkeypatch.setattr(module, "close_members", lambda rows, similarity: rows[["id"]].assign(a=rows["id"], b=rows["id"], by_leader=False)[["a", "b", "by_leader"]])
        read[n] = module.long_list_pairs(shared, made, led, 0.8).count()
        monkeypatch.setattr(module, "close_members", real)
    assert read[1600] <= 6 * max(read[400], 100)


@pytest.mark.parametrize("block", [1024, 60])
def test_copies_made_of_common_passages(spark, monkeypatch, block):
    """Made-up pages of 5 out of 40 passages: each passage is on many pages that
    have little else in common, and only the edited copies are near."""
    monkeypatch.setattr(module, "LIST_BLOCK", block)
    rng = random.Random(3)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(40)]
    pages = [" ".join(rng.sample(passages, 5)) for _ in range(1500)]
    for i in range(1400, 1500):
        copy = pages[i].split()
        copy[rng.randrange(len(copy))] = "edited"
        pages.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    component = {r["id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert [i for i in range(1400, 1500) if component[100 + i] != component[i]] == []


@pytest.mark.parametrize("shingles", [100, 400])
def test_barely_similar_sets_share_the_longest_run(shingles):
    """Sketches of made-up pairs with a similarity of 0.8: lists that are split by
    runs of hashes keep such pairs together."""
    rng, size, apart = random.Random(6), module.SKETCH_SIZE, 0
    for _ in range(5000):
        owners = [0] * (shingles * 8 // 10) + [1, 2] * (shingles // 10)
        rng.shuffle(owners)
        runs = []
        for other in (1, 2):
            sketch = [at for at, owner in enumerate(owners) if owner != other][:size]
            runs.append({tuple(sketch[i:i + module.LONGEST_RUN]) for i in range(size - module.LONGEST_RUN + 1)})
        apart += not runs[0] & runs[1]
    assert apart <= 5
