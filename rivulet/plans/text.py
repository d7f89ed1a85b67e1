"""Jobs over ``text_lines``: word counts in their batch forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_on_space
from rivulet.operators import words as W
from rivulet.operators.scan import range_bucket_splits
from rivulet.session import use_utc
from rivulet.sources.tables import read_log


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, root, "text_lines")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """``word, n`` over every line (case-folded, split on non-word runs)."""
    return W.count_words(W.explode_words(_lines(spark, root)))


def word_count_space(spark: SparkSession, root: str) -> DataFrame:
    """``word, n`` with words split on single spaces."""
    return W.count_words(W.explode_words(_lines(spark, root), splitter=split_on_space))


def flat_map_values(spark: SparkSession, root: str) -> DataFrame:
    """``seq, pos, word``: one row per word of each line."""
    out = W.explode_words(_lines(spark, root))
    return out.select("seq", F.col("pos").cast("int"), "word")


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, value`` with the value lower-cased."""
    return _lines(spark, root).select("seq", "key", F.lower("value").alias("value"))


def count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``seq, pos, word, n``: the word's running count after each occurrence."""
    lines = _lines(spark, root)
    splits = range_bucket_splits(lines, "seq")
    return W.word_count_changelog(W.explode_words(lines), splits=splits)


def approx_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """``word, n_est`` for the ``k`` most frequent words."""
    return W.top_words(W.count_words(W.explode_words(_lines(spark, root))), k)


def word_count_windowed(spark: SparkSession, root: str) -> DataFrame:
    """``word, window_start, n`` per UTC hour of arrival."""
    return W.words_per_hour(W.explode_words(_lines(spark, root), keep=("seq", "ts")))

def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """``day, rank, word, n, before``: the ten words that grew most each day."""
    return W.trending_words(W.explode_words(_lines(spark, root), keep=("ts",)))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the batch results above; the test suite compares each job with it.

_WORDS_CTE = r"""
WITH l AS (
  SELECT seq, ts, value, lower(value) AS low,
         regexp_replace(lower(value), '[^a-z0-9_]+$', '') AS s
  FROM text_lines WHERE value IS NOT NULL
), w AS (
  SELECT seq, ts, CASE WHEN s = '' AND low = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(s, '[^a-z0-9_]+') END AS ws
  FROM l
), words AS (
  SELECT seq, ts, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM w
)
"""

WORD_COUNT_SQL = _WORDS_CTE + "SELECT word, count(*) AS n FROM words GROUP BY word"

FLAT_MAP_VALUES_SQL = _WORDS_CTE + "SELECT seq, pos, word FROM words"

COUNT_CHANGELOG_SQL = _WORDS_CTE + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM words"""

WORD_COUNT_WINDOWED_SQL = _WORDS_CTE + """
SELECT word, time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS window_start, count(*) AS n
FROM words GROUP BY ALL"""

WORD_COUNT_SPACE_SQL = r"""
WITH l AS (
  SELECT lower(value) AS low, regexp_replace(lower(value), ' +$', '') AS s
  FROM text_lines WHERE value IS NOT NULL
), w AS (
  SELECT CASE WHEN s = '' AND low = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
              ELSE string_split(s, ' ') END AS ws FROM l
)
SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word"""

MAP_VALUES_SQL = "SELECT seq, key, lower(value) AS value FROM text_lines"

SOURCE_STREAM_SQL = "SELECT seq, ts, key, value FROM text_lines"

TRENDING_WORDS_SQL = _WORDS_CTE + """
, d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL)
, g AS (
  SELECT d.day, d.word, d.n, coalesce(p.n, 0) AS before
  FROM d LEFT JOIN d p ON p.word = d.word AND p.day = d.day - 1 WHERE d.day > (SELECT min(day) FROM d)
)
, r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n - before DESC, word) AS INTEGER) AS rank, word, n, before
  FROM g WHERE n > before
)
SELECT * FROM r WHERE rank <= 10"""
