"""Word counting: classic per-occurrence count cases and tokenizer edge cases."""

from pyspark.sql import functions as F

from rivulet.functions.text import split_on_space, split_words
from rivulet.plans import text
from tests.tables import arrivals, write_tables


def _lines(spark, tmp_path, values):
    ts = arrivals(len(values))
    return write_tables(spark, tmp_path, {"text_lines": [(i + 1, ts[i], None, v) for i, v in enumerate(values)]})


def test_counts_follow_each_occurrence(spark, tmp_path):
    root = _lines(spark, tmp_path, ["Slow river bends", "slow River mouth", "bends"])
    rows = text.count_changelog(spark, root).orderBy("seq", "pos").collect()
    assert [(r.word, r.n) for r in rows] == [
        ("slow", 1), ("river", 1), ("bends", 1), ("slow", 2), ("river", 2), ("mouth", 1), ("bends", 2)]


def test_words_become_lower_case(spark, tmp_path):
    root = _lines(spark, tmp_path, ["Tea TEA tea tEA"])
    rows = text.count_changelog(spark, root).orderBy("seq", "pos").collect()
    assert [(r.word, r.n) for r in rows] == [("tea", n) for n in (1, 2, 3, 4)]


def test_tokenizers_match_java_split(spark):
    cases = [
        ("a b.", ["a", "b"], ["a", "b."]),
        (" a", ["", "a"], ["", "a"]),
        ("", [""], [""]),
        ("...", [], ["..."]),
        ("café x", ["caf", "x"], ["café", "x"]),
        ("a  b ", ["a", "b"], ["a", "", "b"]),
        ("a \n", ["a"], ["a", "\n"]),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(split_words(F.col("v")).alias("w"), split_on_space(F.col("v")).alias("s")).collect()
    for (value, words, spaced), row in zip(cases, got):
        assert row.w == words, value
        assert row.s == spaced, value


def test_word_count_totals_equal_changelog_ends(spark, tmp_path):
    root = _lines(spark, tmp_path, ["A b  c", "b, B!", "", "...", " lead", None, "ÉTÉ été"])
    counts = {r.word: r.n for r in text.word_count(spark, root).collect()}
    last = {}
    for r in text.count_changelog(spark, root).orderBy("seq", "pos").collect():
        last[r.word] = r.n
    assert counts == last
    assert counts[""] == 3  # the empty line, the leading space and the leading "é"
    assert counts["t"] == 2  # "été" splits around its accents
    assert counts["b"] == 3


def test_top_words_are_exact_counts(spark, tmp_path):
    root = _lines(spark, tmp_path, ["x y z x y x", "w x"])
    rows = text.approx_top_words(spark, root, k=2).collect()
    assert [(r.word, r.n_est) for r in rows] == [("x", 4), ("y", 2)]
