"""Transactional writes: data rows followed by one COMMIT or ABORT marker.

A transaction is ``(producer_id, txn_id)``. Its first marker in ``seq`` order
decides it; without a marker it is open. Only committed data rows are ever
visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.jsonfmt import read_integer

TXN = ["producer_id", "txn_id"]
DECISIONS = ["COMMIT", "ABORT"]


def transaction_states(log: DataFrame) -> DataFrame:
    """``producer_id, txn_id, state, data_rows`` with state committed,
    aborted or open."""
    is_marker = F.col("marker").isin(DECISIONS)
    per = log.groupBy(*TXN).agg(
        F.min_by("marker", F.when(is_marker, F.col("seq"))).alias("decision"),
        F.count(F.when(F.col("marker").isNull(), 1)).alias("data_rows"),
    )
    state = (
        F.when(F.col("decision") == "COMMIT", F.lit("committed"))
        .when(F.col("decision") == "ABORT", F.lit("aborted"))
        .otherwise(F.lit("open"))
    )
    return per.select(*TXN, state.alias("state"), "data_rows")


def outcomes(log: DataFrame) -> DataFrame:
    """Per producer: committed, aborted and open transactions, and the data
    rows left visible (committed) or hidden (aborted or open)."""
    s = transaction_states(log)
    committed = F.col("state") == "committed"
    return s.groupBy("producer_id").agg(
        F.count(F.when(committed, 1)).alias("committed"),
        F.count(F.when(F.col("state") == "aborted", 1)).alias("aborted"),
        F.count(F.when(F.col("state") == "open", 1)).alias("open_txns"),
        F.coalesce(F.sum(F.when(committed, F.col("data_rows"))), F.lit(0)).cast("long").alias("committed_rows"),
        F.coalesce(F.sum(F.when(~committed, F.col("data_rows"))), F.lit(0)).cast("long").alias("hidden_rows"),
    )


def committed_rows(log: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Data rows of committed transactions: ``topic, seq, producer_id,
    txn_id, key, value``."""
    states = states if states is not None else transaction_states(log)
    done = states.where(F.col("state") == "committed").select(*TXN)
    return (
        log.where(F.col("marker").isNull())
        .join(done, TXN, "left_semi")
        .select("topic", "seq", "producer_id", "txn_id", "key", "value")
    )


def with_delta(log: DataFrame) -> DataFrame:
    """The data rows with ``delta``, what an entry adds to its account. Rows
    without a topic, a key or a whole-number delta are no entries: null."""
    read = read_integer(log.where(F.col("marker").isNull()), F.col("value"), "delta")
    return read.withColumn("delta", F.when(F.col("topic").isNotNull() & F.col("key").isNotNull(), F.col("delta")))


def ledger_balances(log: DataFrame) -> DataFrame:
    """``topic, key, entries, balance, open_entries, open_delta``: each account
    from committed transactions, and what open ones would still add.

    Entries are summed per transaction and account before they meet their
    transaction's state, so a busy account moves one row per transaction.
    """
    entries = with_delta(log).where(F.col("delta").isNotNull())
    sums = entries.groupBy(*TXN, "topic", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("delta").alias("delta"))
    counting = sums.join(transaction_states(log).where("state <> 'aborted'").select(*TXN, "state"), TXN)

    def total(column: str, state: str, name: str):
        return F.sum(F.when(F.col("state") == state, F.col(column)).otherwise(0)).alias(name)

    return counting.groupBy("topic", "key").agg(
        total("n", "committed", "entries"), total("delta", "committed", "balance"),
        total("n", "open", "open_entries"), total("delta", "open", "open_delta"))
