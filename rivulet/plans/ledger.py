"""Jobs over ``txn_log``: transactional writes to two ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import transactions as T
from rivulet.session import use_utc
from rivulet.sources.tables import read_log


def transaction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return T.outcomes(read_log(spark, root, "txn_log"))


def committed_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return T.committed_rows(read_log(spark, root, "txn_log"))


def ledger_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance of every account in both ledgers, and what open transactions would add."""
    use_utc(spark)
    return T.ledger_balances(read_log(spark, root, "txn_log"))


def rejected_entries(spark: SparkSession, root: str) -> DataFrame:
    """Data rows that are no entries of a ledger."""
    use_utc(spark)
    return T.with_delta(read_log(spark, root, "txn_log")).where("delta IS NULL").drop("delta")


# Reference SQL (DuckDB) for the batch results above.

_STATES_CTE = """
WITH s AS (
  SELECT producer_id, txn_id,
    arg_min(marker, seq) FILTER (WHERE marker IN ('COMMIT', 'ABORT')) AS decision,
    count(*) FILTER (WHERE marker IS NULL) AS data_rows
  FROM txn_log GROUP BY producer_id, txn_id
)
"""

TRANSACTION_OUTCOMES_SQL = _STATES_CTE + """
SELECT producer_id,
  count(*) FILTER (WHERE decision = 'COMMIT') AS committed,
  count(*) FILTER (WHERE decision = 'ABORT') AS aborted,
  count(*) FILTER (WHERE decision IS NULL) AS open_txns,
  CAST(coalesce(sum(data_rows) FILTER (WHERE decision = 'COMMIT'), 0) AS BIGINT) AS committed_rows,
  CAST(coalesce(sum(data_rows) FILTER (WHERE decision IS DISTINCT FROM 'COMMIT'), 0) AS BIGINT) AS hidden_rows
FROM s GROUP BY producer_id"""

COMMITTED_LEDGER_ROWS_SQL = _STATES_CTE + """
SELECT t.topic, t.seq, t.producer_id, t.txn_id, t.key, t.value
FROM txn_log t JOIN s USING (producer_id, txn_id) WHERE t.marker IS NULL AND s.decision = 'COMMIT'"""

LEDGER_BALANCES_SQL = _STATES_CTE + """
, d AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM txn_log
  WHERE marker IS NULL AND topic IS NOT NULL AND key IS NOT NULL
), e AS (
  SELECT producer_id, txn_id, topic, key, CAST(json_extract_string(doc, '$.delta') AS BIGINT) AS delta
  FROM d WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.delta') IN ('BIGINT', 'UBIGINT')
)
SELECT topic, key, count(*) FILTER (WHERE decision = 'COMMIT') AS entries,
  CAST(coalesce(sum(delta) FILTER (WHERE decision = 'COMMIT'), 0) AS BIGINT) AS balance,
  count(*) FILTER (WHERE decision IS NULL) AS open_entries,
  CAST(coalesce(sum(delta) FILTER (WHERE decision IS NULL), 0) AS BIGINT) AS open_delta
FROM e JOIN s USING (producer_id, txn_id) WHERE decision IS DISTINCT FROM 'ABORT' GROUP BY topic, key"""
