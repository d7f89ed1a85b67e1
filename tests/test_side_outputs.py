"""Rejects, fail-fast decoding and late-line side outputs."""

import datetime as dt
import glob
import os

import pytest

from rivulet.plans import jobs
from rivulet.session import work_root
from rivulet.sources.tables import SCHEMAS
from tests.tables import at, write_tables

# made-up invoice lines: two good ones, one without a separator, one with bad JSON
LINES = [
    'S1:{"InvoiceNumber": 1, "CreatedTime": "2019-02-05T10:00:00Z", "StoreID": "S1", "TotalAmount": 5}',
    "no separator here",
    'S1:{"InvoiceNumber": 2, "CreatedTime": "2019-02-05T10:01:00Z", "StoreID": "S1", "TotalAmount": "7.5"}',
    'S1:{"InvoiceNumber": 3, "CreatedTime": "2019-02-05T10:0',
]


def _root(spark, tmp_path):
    rows = [(i + 1, at("11:00:00") + dt.timedelta(seconds=i), 0, line) for i, line in enumerate(LINES)]
    return write_tables(spark, tmp_path, {"invoice_feed": rows, "click_feed": [], "heartbeat_feed": []})


def _latest_output(spark, prefix, sub):
    runs = sorted(glob.glob(os.path.join(work_root(spark).removeprefix("file:"), f"{prefix}-*")), key=os.path.getmtime)
    return spark.read.parquet(os.path.join(runs[-1], sub))


def test_rows_that_are_no_ledger_entries(spark, tmp_path):
    """Made-up entries: two good ones, and rows without an account or a whole number."""
    values = [("a", '{"delta": 5, "note": "x"}'), ("a", '{"delta": -7}'), ("a", '{"delta": "5"}'), ("a", '{"delta": 5.0}'), ("a", "[5]"),
              ("a", '{"delta": 5} {}'), ("a", '{"delta": 5'), ("a", '{"amount": 5}'), ("a", None), (None, '{"delta": 5}')]
    fields = spark.createDataFrame([], SCHEMAS["txn_log"]).columns
    rows = [{"seq": i, "ts": at("11:00:00"), "producer_id": 1, "txn_id": 1, "topic": "ledger-main", "key": key, "value": value}
            for i, (key, value) in enumerate(values)]
    rows.append({"seq": 99, "ts": at("11:00:00"), "producer_id": 1, "txn_id": 1, "marker": "COMMIT"})
    rows.append({**rows[0], "seq": 100, "txn_id": 2})
    root = write_tables(spark, tmp_path, {"txn_log": [tuple(r.get(f) for f in fields) for r in rows]})
    assert [tuple(r) for r in jobs.ledger_balance_job(spark, root).collect()] == [("ledger-main", "a", 2, -2, 1, 5)]
    assert sorted(r.seq for r in _latest_output(spark, "ledger_balance_job", "rejects").collect()) == list(range(2, 10))


def test_fail_fast_stops_at_the_first_bad_line(spark, tmp_path):
    root = _root(spark, tmp_path)
    with pytest.raises(ValueError, match="seq 2"):
        jobs.ingest_json_typed(spark, root, fail_fast=True)


def test_rejects_are_written(spark, tmp_path):
    root = _root(spark, tmp_path)
    typed = jobs.ingest_json_typed(spark, root)
    assert sorted(r.TotalAmount for r in typed.collect()) == [5.0, 7.5]
    assert sorted(r.seq for r in _latest_output(spark, "ingest_json_typed", "rejects").collect()) == [2, 4]
    keyed = jobs.ingest_keyed_lines(spark, root)
    assert keyed.count() == 3
    assert [r.seq for r in _latest_output(spark, "ingest_keyed_lines", "rejects").collect()] == [2]
