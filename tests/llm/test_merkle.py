import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rivulet.llm import merkle
from rivulet.llm.merkle import manifest, missing, verified

COLUMNS = ("doc_id", "source", "lang", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def with_siblings(nodes):
    """The end of a tree, and for each leaf its siblings by level with its place among them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place - place % 3:place - place % 3 + 3]
            paths[leaf].append((place % 3, run[:place % 3] + run[place % 3 + 1:]))
        nodes, at = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], paths


def brute_force(rows, changed):
    """``(id, leaf, subroot, root, proof, folded root, verified)`` of each row, from whole trees."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0], leaf_of(row), leaf_of(changed(row))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: with_siblings([leaf for *_, leaf, _ in sorted(sources[s])]) for s in order}
    root, top = with_siblings([trees[s][0] for s in order])
    for s, above in zip(order, top):
        for (_, i, leaf, now), path in zip(sorted(sources[s]), trees[s][1]):
            folded, whole = now, path + above
            for place, siblings in whole:
                folded = sha("".join([*siblings[:place], folded, *siblings[place:]]))
            yield i, leaf, trees[s][0], root, sha("".join(x for _, siblings in whole for x in siblings)), folded, folded == root


def made_up_rows(n, sources):
    rng = random.Random(n)
    return [(i, rng.choice(sources), rng.choice(["x", None]), rng.choice([None, "", "a\nb", "é\n", "long " * 50])) for i in rng.sample(range(10 * n), n)]


@pytest.mark.parametrize("levels", [9, 1, 2])
@pytest.mark.parametrize("n, sources", [(200, ["hot", "hot", "hot", "b", "é", None, "", "-"]), (1, ["a"]), (28, [None])])
def test_proofs_equal_brute_force(spark, monkeypatch, levels, n, sources):
    monkeypatch.setattr(merkle, "NUMBERED_ROWS", 30)
    rows = made_up_rows(n, sources)

    def changed(row):
        return (*row[:3], row[3].replace("\n", "") if row[3] and row[0] % 2 else row[3])

    schema = "doc_id long, source string, lang string, text string"
    known = manifest(spark.createDataFrame(rows, schema), COLUMNS, block_levels=levels)
    found = verified(spark.createDataFrame([changed(r) for r in rows], schema), known, COLUMNS, block_levels=levels)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, changed))


def test_missing_nodes_are_the_fewest():
    """Of a tree of 11 leaves, the rows 3, 4 and 5 are one run and need no leaf from elsewhere."""
    assert [(level, places.tolist()) for level, places in missing(np.array([3, 4, 5]), 11)] == [(0, []), (1, [0, 2]), (2, [1])]
    assert [(level, places.tolist()) for level, places in missing(np.array([0, 10]), 11)] == [(0, [1, 2, 9]), (1, [1, 2]), (2, [])]


def test_lost_added_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, text string, leaf string, tree long"
    rows = [(1, "a", "x", "one", "q", 1), (2, "a", "x", "two", "q", 1), (2, "a", "x", "two", "q", 1), (None, "a", "x", "no id", "q", 1), (3, None, None, None, None, None)]
    known = manifest(spark.createDataFrame(rows, schema), COLUMNS)
    copy = spark.createDataFrame([*rows[1:], (9, "a", "x", "new", "q", 1)], schema)
    found = [(r["id"], r["leaf"] is None, r["folded_root"] is None, r["verified"]) for r in verified(copy, known, COLUMNS).collect()]
    assert sorted(found, key=str) == sorted([(1, False, True, False), (2, False, False, True), (2, False, False, True), (None, False, False, True), (3, False, False, True),
                                             (9, True, True, False)], key=str)
    empty = spark.createDataFrame([], schema)
    assert verified(empty, manifest(empty, COLUMNS), COLUMNS).collect() == []
