import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.language import UNKNOWN, Labeller, learn_languages, with_language
from rivulet.llm.quality import CONSISTENCY, LEAST_SPREAD, STEPS, robust_estimates, with_quality
from rivulet.llm.words import Texts
from tests.llm.rows import SCHEMA, corpus, words


def counts(text):
    found, text = words(text), text or ""
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    rows = corpus() + [(900, "a b c d e a b c d e", "x", "b", "m", "q", 7), (901, "x #1\nx #1\n\nx #1", "x", "b", "m", "q", 7)]
    judged = with_quality(spark.createDataFrame(rows, SCHEMA))
    assert judged.columns[-1] == "quality_1"
    for row in judged.collect():
        n_words, chars, symbols, lines, repeated = counts(row["text"])
        found = row["quality_1"]
        assert tuple(found)[:5] == (n_words, chars, symbols, lines, repeated), row["doc_id"]
        assert found["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (found["base_failed"] and found["kept"]) and found["kept"] is not None


def test_junk_is_far_from_its_peers(spark):
    rng = random.Random(1)
    clean = [(i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(80)), "x", "b", "m", "q", 7) for i in range(400)]
    junk = [(1000 + i, " ".join(f"{w}{'$%&'[i % 3] * 3}" for w in clean[i][1].split()), "x", "b", "m", "q", 7) for i in range(40)]
    judged = with_quality(spark.createDataFrame(clean + junk, SCHEMA)).select("doc_id", "quality_1.kept").collect()
    assert {i for i, kept in judged if kept} == set(range(400))
    assert with_quality(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("texts", [3, 150, 199, 200, 250])
def test_a_rare_language_is_judged_by_its_own_texts(spark, texts):
    """Made-up texts: many of short words in several sources, few of long words in one."""
    rng = random.Random(3)

    def text(least, most):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(least, most))) for _ in range(80))

    common = [(i, text(1, 9), "x", f"s{i % 7}", "m", "q", 7) for i in range(1000)]
    rare = [(5000 + i, text(12, 20), "y", "s1", "m", "q", 7) for i in range(texts)]
    judged = with_quality(spark.createDataFrame(common + rare, SCHEMA)).select("doc_id", "quality_1.kept").collect()
    assert [i for i, kept in judged if not kept] == []


def test_estimates_equal_brute_force(spark):
    """The concentration steps on whole arrays; a fifth of the made-up rows is junk."""
    rng = np.random.default_rng(1)
    rates = np.round(np.r_[rng.normal(1500, 50, (400, 4)), rng.normal(4000, 50, (100, 4))]).astype(int)
    least = np.diag(np.square(LEAST_SPREAD, dtype=float))
    centre, covariance = np.median(rates, axis=0), least
    for _ in range(STEPS):
        off = np.ceil(16 * np.log1p(np.einsum("ij,jk,ik->i", rates - centre, np.linalg.inv(covariance), rates - centre)))
        inside = rates[off <= np.quantile(off, 0.75)]
        centre, covariance = inside.mean(axis=0), CONSISTENCY * np.cov(inside.T, bias=True) + least
    found = robust_estimates(spark.createDataFrame([("a", *map(int, r)) for r in rates], "peers string, r0 long, r1 long, r2 long, r3 long")).first()
    assert found["texts"] == 500 and np.allclose(found["centre"], centre) and np.allclose(np.reshape(found["covariance"], (4, 4)), covariance)
    assert abs(centre - 1500).max() < 20


def two_languages(n):
    """Made-up languages that differ in letters and word ends."""
    rng = random.Random(2)
    word = {"x": lambda: "".join(rng.choices("abcd", k=4)) + "ung", "y": lambda: "".join(rng.choices("cdef", k=4)) + "ión"}
    return word, [(i, " ".join(word["xy"[i % 2]]() for _ in range(40)), "xy"[i % 2], "b", "m", "q", 7) for i in range(n)]


def test_languages_of_unseen_texts(spark):
    _, rows = two_languages(300)
    odd = [(1000, None, "x", "b", "m", "q", 7), (1001, "12 34 !", "x", "b", "m", "q", 7), (1002, "", None, "b", "m", "q", 7)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = with_language(docs, learn_languages(docs, learn_from=F.col("doc_id") < 150)).where("doc_id >= 150").collect()
    assert all(r["language"]["lang"] == (UNKNOWN if r["doc_id"] >= 1000 else r["lang"]) and 0 <= r["language"]["score"] <= 1 for r in found)


def test_words_of_switched_text(spark):
    word, rows = two_languages(200)
    labeller = Labeller(learn_languages(spark.createDataFrame(rows, SCHEMA)))
    import pyarrow as pa

    each, _ = labeller.words(Texts(pa.array([" ".join([word["x"]() for _ in range(20)] + [word["y"]() for _ in range(20)])])))
    assert each.argmax(axis=1).tolist() == [0] * 20 + [1] * 20


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None, "b", "m", "q", 7)], SCHEMA)
    assert [r["language"]["lang"] for r in with_language(docs, learn_languages(docs)).collect()] == [UNKNOWN]


def test_a_language_of_long_texts_is_learned(spark):
    word, rows = two_languages(100)
    long = [(2000 + i, "½ " + " ".join("".join(random.Random(i * j).choices("uvwx", k=5)) for j in range(4000)), "z", "b", "m", "q", 7) for i in range(1, 6)]
    docs = spark.createDataFrame(rows + long + rows[:5], SCHEMA)
    model = learn_languages(docs)
    asked = spark.createDataFrame([(1, long[0][1], "LANG"), (2, "10 ½ 2² Ⅷ", "LANG"), (3, word["y"]() * 3, "LANG")], "doc_id long, text string, language string")
    found = with_language(asked, model)
    assert found.columns[-1] == "language_1" and [r["language_1"]["lang"] for r in found.orderBy("doc_id").collect()] == ["z", UNKNOWN, "y"]
    assert with_language(asked.limit(0), learn_languages(docs.limit(0))).collect() == []


def test_messages_equal_a_plain_forward_backward():
    """Probabilities of labels in a row, from all ways to label it."""
    from itertools import product

    from rivulet.llm.language import chain, marginals

    rng = np.random.default_rng(2)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.arange(7) == 4
    first[0] = True
    expected = np.zeros((7, 3))
    for labels in product(range(3), repeat=7):
        steps = sum(transitions[a, b] for i, (a, b) in enumerate(zip(labels, labels[1:])) if not first[i + 1])
        expected[np.arange(7), labels] += np.exp(scores[np.arange(7), labels].sum() + steps)
    assert np.allclose(marginals(*chain(scores, transitions, first)), expected / expected.sum(axis=1, keepdims=True))
