import random
from collections import Counter

import pytest

from rivulet.llm import spelling
from rivulet.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words, least_length=5, least_count=3):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= least_length and c >= least_count}
    others = {w: [o for o in n if near(w, o)] for w in n}
    form = {w: min(found, key=lambda o: (-n[o], o)) if found else None for w, found in others.items()}
    form = {w: o if o and n[o] >= 2 * n[w] else None for w, o in form.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(others[w]), n.get(form[w])


def made_up_words(seed=1):
    """Words of few syllables, so that beginnings and ends are common, edited here and there."""
    rng = random.Random(seed)
    base = ["".join(rng.choices(["the", "on", "er", "in", "é", "aa"], k=rng.randint(1, 6))) for _ in range(250)]
    for word in list(base):
        at = rng.randrange(len(word))
        base.append(word[:at] + rng.choice(["", "x", word[at] + "a"]) + word[at + 1:])
    return [w for w in base for _ in range(rng.choice([1, 2, 3, 4, 7, 20, 50]))] + [None, ""]


@pytest.mark.parametrize("pairs, least_length", [(64, 5), (1, 5), (1, 1)])
def test_forms_equal_brute_force(spark, monkeypatch, pairs, least_length):
    monkeypatch.setattr(spelling, "SHORT_LIST_PAIRS", pairs)
    words = made_up_words()
    found = spelling_variants(spark.createDataFrame([(w, "x") for w in words], "word string, n string"), least_length=least_length)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, brute_force(words, least_length)))


def test_words_with_a_common_beginning_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up words that all begin alike: 3,000 words would make millions of pairs."""
    rng = random.Random(2)
    words = {"beginning" + "".join(rng.choices("abcdefgh", k=9)) for _ in range(3000)}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    compared = []
    real = spelling.stored

    def counted(df, name):
        out = real(df, name)
        if name == "chunk-lists":
            compared.append(out.where("whole").select("key", "pairs").distinct().groupBy().sum("pairs").first()[0] or 0)
        return out

    monkeypatch.setattr(spelling, "stored", counted)
    assert spelling.near_pairs(table).count() == sum(near(a, b) for a in words for b in words if a < b and a[9:12] == b[9:12] or a < b and a[-3:] == b[-3:] and a[9:12] != b[9:12])
    assert sum(compared) < 20 * len(words)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, ÉTÉ×3\nnaïve_x"), (2, None), (None, "ok"), (3, "")], "doc_id long, text string")
    assert sorted(map(str, map(tuple, letter_runs(docs).collect()))) == sorted(map(str, [
        (1, "don"), (1, "t"), (1, "stop"), (1, "ÉtÉ×"), (1, "naïve"), (1, "x"), (None, "ok")]))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
