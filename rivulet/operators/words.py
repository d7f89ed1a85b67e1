"""Word counting over text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import split_words
from rivulet.operators.scan import Running, running


def explode_words(
    lines: DataFrame,
    value_col: str = "value",
    splitter: Callable[[Column], Column] = split_words,
    keep: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """One row per word: the ``keep`` columns of its line, ``pos`` (0-based
    place in the line) and ``word``. Lines that give no words give no rows."""
    return lines.select(*keep, F.posexplode(splitter(F.col(value_col))).alias("pos", "word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n``. Counting aggregates partially in each task first, so a
    very common word moves one row per task through the shuffle."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_state() -> list[Running]:
    return [Running("n", "count", F.lit(1))]


def word_count_changelog(words: DataFrame, splits: list[float] | None = None, carried: DataFrame | None = None) -> DataFrame:
    """After each occurrence, in (seq, pos) order, the word's count so far:
    ``seq, pos, word, n``, from the counts ``carried`` on."""
    out = running(words, ["word"], ["seq", "pos"], word_state(), splits=splits, carried=carried)
    return out.select("seq", F.col("pos").cast("int").alias("pos"), "word", F.col("n").cast("long"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (``word, n_est``), ties broken by word.

    Counts are exact, so each estimate is within any error bound; the top-k
    runs as a per-task top-k followed by one merge of k rows per task.
    """
    return counts.orderBy(F.col("n").desc(), F.col("word")).limit(k).select("word", F.col("n").alias("n_est"))


def words_per_hour(words: DataFrame, ts_col: str = "ts") -> DataFrame:
    """``word, window_start, n`` for each UTC hour of arrival time."""
    return (
        words.groupBy("word", F.window(ts_col, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("word", F.col("w.start").alias("window_start"), "n")
    )


def trending_words(words: DataFrame, k: int = 10, ts_col: str = "ts") -> DataFrame:
    """``day, rank, word, n, before``: for each UTC day but the first, the ``k``
    words that grew most against the day before, ties broken by word.

    Each day's count is also a row of the next day, so both days of a word meet
    in one aggregation instead of a join.
    """
    daily = words.where("word <> ''").groupBy(F.to_date(ts_col).alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    both = daily.select("day", "word", "n", none.alias("before")).union(daily.select(F.date_add("day", 1), "word", none, "n"))
    grown = both.groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("before").alias("before")).where("n > before")
    grown = grown.join(daily.agg(F.min("day").alias("day")), "day", "left_anti")
    ranked = grown.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy((F.col("before") - F.col("n")), "word")))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "word", "n", "before")
