"""Jobs over ``colour_votes``: favourite colours of users who change their mind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import lower_before_comma
from rivulet.operators import votes as V
from rivulet.operators.scan import range_bucket_splits
from rivulet.session import use_utc
from rivulet.sources.tables import read_log


def _votes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, root, "colour_votes")


def parse_votes(spark: SparkSession, root: str) -> DataFrame:
    """``seq, user, colour`` of each valid vote."""
    return V.parse_votes(_votes(spark, root)).select("seq", "user", "colour")


def select_key(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, value``: key is the lower-cased text before the first comma."""
    return _votes(spark, root).select("seq", lower_before_comma(F.col("value")).alias("key"), "value")


def favourite_colour(spark: SparkSession, root: str) -> DataFrame:
    """``colour, n``: users whose current favourite each colour is."""
    return V.favourite_counts(V.parse_votes(_votes(spark, root)))


def latest_value_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``seq, step, colour, n``: every change of the per-colour counts."""
    raw = _votes(spark, root)
    splits = range_bucket_splits(raw, "seq")
    return V.colour_count_changelog(V.parse_votes(raw).select("seq", "user", "colour"), splits)


def vote_flip_counts(spark: SparkSession, root: str) -> DataFrame:
    """``user, votes, changes, current``."""
    raw = _votes(spark, root)
    splits = range_bucket_splits(raw, "seq")
    return V.vote_flips(V.parse_votes(raw).select("seq", "user", "colour"), splits)


# Reference SQL (DuckDB) for the batch results above.

_VOTES_CTE = """
WITH v AS (
  SELECT seq, lower(string_split(value, ',')[1]) AS "user", lower(string_split(value, ',')[2]) AS colour
  FROM colour_votes WHERE value LIKE '%,%'
), votes AS (SELECT * FROM v WHERE colour IN ('red', 'blue', 'green'))
"""

PARSE_VOTES_SQL = _VOTES_CTE + 'SELECT seq, "user", colour FROM votes'

SELECT_KEY_SQL = "SELECT seq, lower(split_part(value, ',', 1)) AS key, value FROM colour_votes"

FAVOURITE_COLOUR_SQL = _VOTES_CTE + """
, cur AS (SELECT "user", arg_max_null(colour, seq) AS colour FROM votes GROUP BY "user")
SELECT c.colour, CAST(count(cur."user") AS BIGINT) AS n
FROM (SELECT DISTINCT colour FROM votes) c LEFT JOIN cur USING (colour) GROUP BY c.colour"""

LATEST_VALUE_CHANGELOG_SQL = _VOTES_CTE + """
, p AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM votes)
, e AS (
  SELECT seq, 0 AS step, prev AS colour, -1 AS d FROM p WHERE prev IS NOT NULL
  UNION ALL SELECT seq, 1 AS step, colour, 1 AS d FROM p
)
SELECT seq, step, colour, CAST(sum(d) OVER (PARTITION BY colour ORDER BY seq, step
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n FROM e"""

VOTE_FLIP_COUNTS_SQL = _VOTES_CTE + """
, p AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM votes)
SELECT "user", count(*) AS votes, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> colour) AS changes,
       arg_max(colour, seq) AS current
FROM p GROUP BY "user" """

STAGE_THROUGH_SQL = _VOTES_CTE + """
SELECT "user", arg_max(colour, seq) AS colour, max(seq) AS seq FROM votes GROUP BY "user" """
