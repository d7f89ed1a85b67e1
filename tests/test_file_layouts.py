"""Streams give the same result whatever files a log lies in."""

import os

import pytest

from rivulet.plans import bank, feeds, jobs, profiles
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_log
from rivulet.streaming import jobs as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.tables import at, write_tables

CASES = [
    (jobs.bank_balance_job, bank.bank_balance_deduplicated, ["bank_transactions"]),
    (jobs.window_final, feeds.window_final, ["invoice_feed"]),
    (jobs.invoice_window_job, feeds.invoice_windows, ["invoice_feed"]),
    (jobs.heartbeat_monitor_job, feeds.heartbeat_verdicts, ["heartbeat_feed"]),
    (jobs.dedup_feed_lines, feeds.dedup_feed_lines_batch, ["heartbeat_feed"]),
    (jobs.source_global_table, profiles.source_table, ["profile_updates"]),
    (jobs.purchase_enrichment_job, profiles.join_asof_left, ["purchases", "profile_updates"]),
]


@pytest.mark.parametrize("stream, batch, logs", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_many_unordered_files(spark, stream, batch, logs):
    given, root = os.path.join(data_dir(), "sf0.001"), new_run_dir(spark, "many-files")
    for name in logs:
        read_log(spark, given, name).repartition(100).write.parquet(f"{root}/{name}.parquet")
    expected = batch(spark, given)
    assert_same_rows(stream(spark, root).select(*expected.columns).collect(), expected.collect(), stream.__name__)


def test_a_transaction_is_published_once(spark, tmp_path):
    # One file for each micro-batch: an open transaction, its end, and another transaction.
    root, work = str(tmp_path / "logs"), new_run_dir(spark, "publish")
    steps = [[(1, 1, "ledger-main", None)], [(2, 1, None, "COMMIT")], [(3, 2, "ledger-main", None), (4, 2, None, "COMMIT")]]
    for rows in steps:
        made = write_tables(spark, tmp_path, {"txn_log": [(seq, at("10:00:00"), 5, txn, topic, None, None, marker) for seq, txn, topic, marker in rows]})
        read_log(spark, made, "txn_log").write.mode("append").parquet(f"{root}/txn_log.parquet")
        published = J.publish_transactions(spark, root, work)
    assert sorted(r["seq"] for r in published.collect()) == [1, 3]
