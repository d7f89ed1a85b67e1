"""Jobs over ``bank_transactions``: JSON deposits per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import bank as B
from rivulet.operators.scan import range_bucket_splits
from rivulet.session import use_utc
from rivulet.sources.tables import read_log

# Accounts kept by the key filter example: the three busiest accounts.
BUSIEST_ACCOUNTS = ["acct-50000000", "acct-50000001", "acct-50000002"]


def _deposits(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, root, "bank_transactions")


def ingest_json_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, name, amount, time, malformed`` for every deposit row."""
    return B.decode_deposits(_deposits(spark, root)).select(
        "seq", "key", "name", F.col("amount").try_cast("int").alias("amount"), "time", "malformed")


def bank_balance(spark: SparkSession, root: str) -> DataFrame:
    """``key, count, balance, time`` over every counted row, repeats included."""
    return B.balances(B.counted_deposits(_deposits(spark, root)))


def bank_balance_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Balances with redelivered sends counted once (the balance job's result)."""
    return B.balances(B.counted_deposits(B.first_delivery(_deposits(spark, root))))


def bank_balance_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, count, balance, time`` after each counted deposit."""
    raw = _deposits(spark, root)
    splits = range_bucket_splits(raw, "seq")
    return B.balance_changelog(B.counted_deposits(raw), splits)


def balance_time_regressions(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, time, latest_time, behind_ms`` of counted deposits, repeats
    left out, that are older than their account's latest when they arrive."""
    raw = _deposits(spark, root)
    return B.time_regressions(B.counted_deposits(B.first_delivery(raw)), range_bucket_splits(raw, "seq"))


def daily_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """``key, day, count, balance`` at the end of each day an account was active."""
    return B.daily_closing(B.counted_deposits(B.first_delivery(_deposits(spark, root))))


def dedup_retries(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the first delivery of each send."""
    return B.first_delivery(_deposits(spark, root))


def filter_records(spark: SparkSession, root: str, keys: list[str] = BUSIEST_ACCOUNTS) -> DataFrame:
    """``seq, key, value`` of rows whose key is one of ``keys``."""
    return _deposits(spark, root).where(F.col("key").isin(keys)).select("seq", "key", "value")


# Reference SQL (DuckDB, session time zone UTC) for the batch results above.

_DEPOSITS_CTE = r"""
WITH d0 AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS vj FROM bank_transactions
), d0b AS (
  SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS obj FROM d0
), d1 AS (
  SELECT *, NOT obj AS malformed,
    CASE WHEN obj THEN json_extract_string(vj, '$.name') END AS name,
    CASE WHEN obj THEN json_extract_string(vj, '$.time') END AS time,
    CASE WHEN obj THEN json_type(vj, '$.amount') END AS a_type,
    CASE WHEN obj THEN json_extract_string(vj, '$.amount') END AS atext
  FROM d0b
), d AS (
  SELECT *,
    CAST(CASE WHEN a_type IS NULL OR a_type = 'NULL' THEN NULL
         WHEN a_type IN ('BIGINT', 'UBIGINT') THEN CAST(atext AS BIGINT)
         WHEN a_type = 'DOUBLE' THEN CAST(trunc(CAST(atext AS DOUBLE)) AS BIGINT)
         WHEN a_type = 'VARCHAR' THEN CASE WHEN regexp_full_match(atext, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                                       THEN CAST(split_part(trim(atext), '.', 1) AS BIGINT) ELSE 0 END
         ELSE 0 END AS BIGINT) AS amount,
    CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
         THEN CAST(floor(epoch_us(try_cast(time AS TIMESTAMPTZ)) / 1000) AS BIGINT) END AS t_ms
  FROM d1
), counted AS (
  SELECT * FROM d WHERE key IS NOT NULL AND NOT malformed AND amount IS NOT NULL AND t_ms IS NOT NULL
), first_sends AS (
  SELECT * FROM d WHERE seq IN (SELECT min(seq) FROM bank_transactions GROUP BY producer_id, partition, producer_seq)
), counted_once AS (
  SELECT * FROM first_sends
  WHERE key IS NOT NULL AND NOT malformed AND amount IS NOT NULL AND t_ms IS NOT NULL
)
"""


def _instant_sql(ms: str) -> str:
    return (f"strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} % 1000 = 0 THEN '' "
            f"ELSE '.' || lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0') END || 'Z'")


INGEST_JSON_DYNAMIC_SQL = _DEPOSITS_CTE + "SELECT seq, key, name, TRY_CAST(amount AS INTEGER) AS amount, time, malformed FROM d"

BANK_BALANCE_SQL = _DEPOSITS_CTE + f"""
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance, {_instant_sql('max(t_ms)')} AS time
FROM counted GROUP BY key"""

BANK_BALANCE_DEDUPLICATED_SQL = _DEPOSITS_CTE + f"""
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance, {_instant_sql('max(t_ms)')} AS time
FROM counted_once GROUP BY key"""

BANK_BALANCE_CHANGELOG_SQL = _DEPOSITS_CTE + f"""
, r AS (
  SELECT seq, key,
    count(*) OVER w AS count, CAST(sum(amount) OVER w AS BIGINT) AS balance, max(t_ms) OVER w AS m
  FROM counted WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, key, count, balance, {_instant_sql('m')} AS time FROM r"""

DAILY_CLOSING_BALANCES_SQL = _DEPOSITS_CTE + """
, per_day AS (
  SELECT key, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS c, sum(amount) AS b FROM counted_once GROUP BY ALL
)
SELECT key, day, CAST(sum(c) OVER w AS BIGINT) AS count, CAST(sum(b) OVER w AS BIGINT) AS balance
FROM per_day WINDOW w AS (PARTITION BY key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BALANCE_TIME_REGRESSIONS_SQL = _DEPOSITS_CTE + """
, r AS (
  SELECT seq, key, t_ms, max(t_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM counted_once
)
SELECT seq, key, epoch_ms(t_ms) AS time, epoch_ms(m) AS latest_time, m - t_ms AS behind_ms FROM r WHERE t_ms < m"""

DEDUP_RETRIES_SQL = """
SELECT seq, ts, partition, producer_id, producer_seq, key, value FROM bank_transactions
WHERE seq IN (SELECT min(seq) FROM bank_transactions GROUP BY producer_id, partition, producer_seq)"""

FILTER_RECORDS_SQL = """
SELECT seq, key, value FROM bank_transactions WHERE key IN ('acct-50000000', 'acct-50000001', 'acct-50000002')"""
