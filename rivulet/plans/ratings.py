"""Jobs over ``ratings`` (typed records without a log position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import parse_instant_ms
from rivulet.session import use_utc
from rivulet.sources.tables import read_log


def rating_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """``title, window_start, window_end, n`` (count as text) per 10 minutes."""
    use_utc(spark)
    r = read_log(spark, root, "ratings").withColumn("event_time", parse_instant_ms(F.col("timestamp")))
    w = r.where(F.col("event_time").isNotNull()).groupBy("title", F.window("event_time", "10 minutes").alias("w"))
    return w.agg(F.count(F.lit(1)).alias("c")).select(
        "title", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("c").cast("string").alias("n"),
    )


def map_key_value(spark: SparkSession, root: str) -> DataFrame:
    """``key, value``: title and the rating as text with one decimal."""
    use_utc(spark)
    r = read_log(spark, root, "ratings")
    return r.select(F.col("title").alias("key"), F.format_string("%.1f", F.col("rating")).alias("value"))


def title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """``title, release_year, ratings, average``; spellings of a title that differ
    only in case or outer spaces are one title."""
    use_utc(spark)
    by_title = read_log(spark, root, "ratings").groupBy(F.trim(F.lower("title")).alias("title"), "release_year")
    return by_title.agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("average"))


# Reference SQL (DuckDB, session time zone UTC) for the batch results above.

RATING_WINDOW_COUNTS_SQL = r"""
WITH r AS (
  SELECT title, CAST(floor(epoch_us(try_cast("timestamp" AS TIMESTAMPTZ)) / 1000) AS BIGINT) AS t FROM ratings
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
)
SELECT title, epoch_ms(CAST(floor(t / 600000) * 600000 AS BIGINT)) AS window_start,
       epoch_ms(CAST(floor(t / 600000) * 600000 AS BIGINT) + 600000) AS window_end,
       CAST(count(*) AS VARCHAR) AS n
FROM r GROUP BY ALL"""

MAP_KEY_VALUE_SQL = "SELECT title AS key, printf('%.1f', rating) AS value FROM ratings"

TITLE_RATINGS_SQL = """
SELECT trim(lower(title), ' ') AS title, release_year, count(*) AS ratings, avg(rating) AS average
FROM ratings GROUP BY ALL"""
