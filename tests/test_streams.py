"""Streams replayed in several micro-batches end where the batch jobs do."""

import os

import pytest

from rivulet.plans import bank, feeds, ledger, profiles, text, votes
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_log
from rivulet.operators.scan import BUCKET_ROWS_CONF
from rivulet.streaming import changelogs, windows
from rivulet.streaming import jobs as J
from rivulet.streaming.enrichment import enrich_purchases_stream
from rivulet.streaming.runs import log_chunks, over_arrivals
from tests.compare import assert_same_rows
from tests.tables import at, replay_as_files, write_tables

FILES = 3


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _replay(spark, sf, *names):
    work = new_run_dir(spark, "replay")
    for name in names:
        replay_as_files(read_log(spark, sf, name), f"{work}/{name}.parquet", FILES)
    return work


def _same(a, b, label):
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], label)


def test_word_count(spark, sf):
    root = _replay(spark, sf, "text_lines")
    _same(J.word_count_stream(spark, root, new_run_dir(spark, "wc"), max_files=1), text.word_count(spark, sf), "wc")


def test_bank_balance(spark, sf):
    root = _replay(spark, sf, "bank_transactions")
    got = J.bank_balance_stream(spark, root, new_run_dir(spark, "bank"), max_files=1)
    _same(got, bank.bank_balance_deduplicated(spark, sf), "bank")


def test_favourite_colours(spark, sf):
    root = _replay(spark, sf, "colour_votes")
    counts = changelogs.favourite_colour_stream(spark, root, new_run_dir(spark, "fav"), max_files=1)
    _same(counts.latest(spark).select("colour", "n"), votes.favourite_colour(spark, sf), "fav")


@pytest.mark.parametrize("purchase_files, profile_files", [(1, 1), (5, 2), (2, 6)])
def test_enrichment(spark, sf, purchase_files, profile_files):
    """Right however the two logs arrive: one may be far ahead of the other."""
    root = new_run_dir(spark, "replay")
    replay_as_files(read_log(spark, sf, "purchases"), f"{root}/purchases.parquet", purchase_files)
    replay_as_files(read_log(spark, sf, "profile_updates"), f"{root}/profile_updates.parquet", profile_files)
    out = enrich_purchases_stream(spark, root, new_run_dir(spark, "enrich"), max_files=1)
    _same(out.read(spark, "all"), profiles.join_asof_left(spark, sf), "enrich all")
    _same(out.read(spark, "hits"), profiles.join_asof_inner(spark, sf), "enrich hits")


@pytest.fixture
def small_ranges(spark):
    spark.conf.set(BUCKET_ROWS_CONF, "500")
    yield
    spark.conf.unset(BUCKET_ROWS_CONF)


@pytest.mark.parametrize("name, stream, batch", [
    ("text_lines", changelogs.word_changelog_stream, text.count_changelog),
    ("bank_transactions", changelogs.balance_changelog_stream, bank.bank_balance_changelog),
    ("colour_votes", changelogs.colour_changelog_stream, votes.latest_value_changelog),
], ids=["words", "balances", "colours"])
def test_changelogs_in_small_ranges_and_batches(spark, sf, small_ranges, name, stream, batch):
    _same(stream(spark, _replay(spark, sf, name), new_run_dir(spark, name), max_files=1), batch(spark, sf), name)


def test_publish_atomic(spark, sf):
    root = _replay(spark, sf, "txn_log")
    got = J.publish_transactions(spark, root, new_run_dir(spark, "txn"), max_files=1)
    _same(got, ledger.committed_ledger_rows(spark, sf), "txn")


def test_global_table(spark, sf):
    root = _replay(spark, sf, "profile_updates")
    _same(J.global_profiles(spark, root, new_run_dir(spark, "global"), max_files=1),
          profiles.source_table(spark, sf), "global")


def test_dedup_lines(spark, sf):
    root = _replay(spark, sf, "heartbeat_feed")
    _same(J.dedup_lines_stream(spark, root, new_run_dir(spark, "dedup"), max_files=1),
          feeds.dedup_feed_lines_batch(spark, sf), "dedup")


def test_restart_resumes_without_rereading(spark, sf):
    root = _replay(spark, sf, "text_lines")
    work = new_run_dir(spark, "resume")
    J.copy_log(spark, root, work, max_files=1)
    again = J.copy_log(spark, root, work, max_files=1)
    assert again.count() == read_log(spark, sf, "text_lines").count()


def test_closed_heartbeat_minutes(spark, sf, small_ranges):
    root = _replay(spark, sf, "heartbeat_feed")
    got = windows.closed_windows_stream(spark, root, new_run_dir(spark, "beats"), "heartbeat_feed", 60_000, 0,
                                        drop_at_bound=True, max_files=1)
    _same(got, feeds.heartbeat_verdicts(spark, sf).drop("status"), "beats")


def test_final_invoice_windows(spark, sf, small_ranges):
    root = _replay(spark, sf, "invoice_feed")
    got = windows.closed_windows_stream(spark, root, new_run_dir(spark, "final"), "invoice_feed", 300_000, 120_000,
                                        drop_at_bound=False, max_files=1)
    _same(got, feeds.window_final(spark, sf), "final")


def test_invoice_window_counts(spark, sf, small_ranges):
    root = _replay(spark, sf, "invoice_feed")
    out = windows.window_counts_stream(spark, root, new_run_dir(spark, "counts"), "invoice_feed", 300_000, 86_400_000, max_files=1)
    _same(out.state(spark, "counts"), feeds.invoice_windows(spark, sf), "counts")
    _same(out.read(spark, "rejects", windows.REJECTS), feeds.feed_rejects(spark, sf, only="invoice_feed").drop("topic"), "rejects")


def test_click_sessions_closed_once_or_open_at_the_end(spark, sf, small_ranges):
    root = _replay(spark, sf, "click_feed")
    out = windows.click_sessions_stream(spark, root, new_run_dir(spark, "sessions"), max_files=1)
    closed, still_open = out.read(spark, "closed", windows.SESSIONS), out.state(spark, "open")
    assert closed.count() > 0 and still_open.count() > 0
    _same(closed.unionByName(still_open), feeds.click_sessions(spark, sf), "sessions")


def test_a_part_of_a_log_is_one_micro_batch_in_several_files(spark, sf):
    work = new_run_dir(spark, "sessions")
    out = over_arrivals(spark, sf, "click_feed", f"{work}/arrivals", 2, lambda arrivals: windows.click_sessions_stream(spark, arrivals, work))
    assert len(read_log(spark, f"{work}/arrivals", "click_feed").inputFiles()) == 2 * spark.sparkContext.defaultParallelism
    assert sorted(out.batches.commits(spark)) == [0, 1]
    _same(out.read(spark, "closed", windows.SESSIONS).unionByName(out.state(spark, "open")), feeds.click_sessions(spark, sf), "sessions")


#: Made-up feed lines: four batches of one store; the second and the last update a window of the first.
STORE_LINES = [("10:01:00", "08:00:10"), ("10:01:01", "08:01:00"), ("10:02:00", "08:04:59"), ("10:02:01", "08:30:00"), ("10:03:00", "08:31:00"),
               ("10:04:00", "08:02:00"), ("10:04:01", "09:30:00")]


def _store_arrivals(spark, tmp_path):
    lines = [(i, at(ts), 0, f'S1:{{"InvoiceNumber": {i}, "CreatedTime": "2031-03-09T{t}Z", "StoreID": "S1", "TotalAmount": 1}}')
             for i, (ts, t) in enumerate(STORE_LINES)]
    lines.insert(3, (9, at("10:02:02"), 0, "no separator"))
    root = write_tables(spark, tmp_path, {"invoice_feed": []})
    arrivals = f"{root}/arrivals"
    for part in (lines[:2], lines[2:5], lines[5:6], lines[6:]):
        spark.createDataFrame(part, read_log(spark, root, "invoice_feed").schema).coalesce(1).write.mode("append").parquet(f"{arrivals}/invoice_feed.parquet")
    return arrivals


def test_window_updates_are_lines_of_the_log(spark, tmp_path):
    out = windows.window_counts_stream(spark, _store_arrivals(spark, tmp_path), new_run_dir(spark, "log"), "invoice_feed", 300_000, 86_400_000, max_files=1)
    lines = sorted(r["log_line"] for r in out.read(spark, "log").collect())
    first = "window S1 [2031-03-09 08:00:00, 2031-03-09 08:05:00) count"
    assert [line for line in lines if line.startswith(first)] == [f"{first} {n}" for n in (2, 3, 4)] and len(lines) == 6


def test_a_window_is_updated_at_several_triggers_and_late_rows_are_dropped(spark, tmp_path):
    arrivals = _store_arrivals(spark, tmp_path)
    updates = J.window_updates_stream(spark, arrivals, new_run_dir(spark, "updates"), max_files=1)
    assert sorted(r["n"] for r in updates.collect() if r["window_start"] == at("08:00:00")) == [2, 3, 4]
    closed = J.watermark_windows_stream(spark, arrivals, new_run_dir(spark, "late"), max_files=1)
    # The last batch's line from 08:02 comes when the watermark is at 08:28.
    assert {r["window_start"]: r["n"] for r in closed.collect()} == {at("08:00:00"): 3, at("08:30:00"): 2}


def test_lines_and_rejects_are_counted_as_they_pass(spark, tmp_path):
    work = new_run_dir(spark, "tap")
    assert J.invoice_line_log(spark, _store_arrivals(spark, tmp_path), work, max_files=1).count() == 7
    assert sorted(map(tuple, spark.read.parquet(f"{work}/batches").collect())) == [(0, 2, 0), (1, 3, 1), (2, 1, 0), (3, 2, 0)]


def test_balances_of_sends_that_arrive_in_any_order(spark, sf):
    """The log's last part comes first, and each part with a run of its own."""
    root, work = new_run_dir(spark, "replay"), new_run_dir(spark, "bank")
    for part in reversed(log_chunks(read_log(spark, sf, "bank_transactions"), FILES)):
        part.write.mode("append").parquet(f"{root}/bank_transactions.parquet")
        got = J.bank_balance_stream(spark, root, work)
    _same(got, bank.bank_balance_deduplicated(spark, sf), "bank")


def test_an_earlier_copy_replaces_a_send_s_contribution(spark, tmp_path):
    """Made-up deposits: the copy that decides comes last, and had the latest time taken back."""
    def deposit(seq, send, amount, t):
        return (seq, at("10:00:00"), 0, 1, send, "acc", f'{{"name": "a", "amount": {amount}, "time": "2031-03-09T{t}Z"}}')

    root, work = write_tables(spark, tmp_path, {"bank_transactions": [deposit(5, 1, 50, "12:00:00"), deposit(6, 2, 7, "11:00:00")]}), new_run_dir(spark, "bank")
    assert tuple(J.bank_balance_stream(spark, root, work).first()) == ("acc", 2, 57, "2031-03-09T12:00:00Z")
    spark.createDataFrame([deposit(1, 1, 3, "09:00:00")], read_log(spark, root, "bank_transactions").schema).write.mode("append").parquet(f"{root}/bank_transactions.parquet")
    assert tuple(J.bank_balance_stream(spark, root, work).first()) == ("acc", 2, 10, "2031-03-09T11:00:00Z")


def test_replaced_copies_that_are_equal_or_rejected(spark, tmp_path):
    """Made-up deposits: of send 1 an equal copy, a rejected one and one with another amount come, each earlier in the log than the last."""
    def deposit(seq, send, amount):
        return (seq, at("10:00:00"), 0, 1, send, "acc", f'{{"name": "a", "amount": {amount}, "time": "2031-03-09T12:00:00Z"}}')

    root, work = write_tables(spark, tmp_path, {"bank_transactions": [deposit(9, 1, 50), deposit(10, 2, 7)]}), new_run_dir(spark, "bank")
    found = [tuple(J.bank_balance_stream(spark, root, work).first())[1:3]]
    for row in (deposit(8, 1, 50), deposit(7, 1, "null"), deposit(6, 1, 3), deposit(11, 1, 90)):
        spark.createDataFrame([row], read_log(spark, root, "bank_transactions").schema).write.mode("append").parquet(f"{root}/bank_transactions.parquet")
        found.append(tuple(J.bank_balance_stream(spark, root, work).first())[1:3])
    assert found == [(2, 57), (2, 57), (1, 7), (2, 10), (2, 10)]


def test_sends_are_not_handed_to_python_one_by_one(spark, sf, capsys):
    """A Python call per send makes balances slow."""
    def with_plan(write):
        def step(batch, batch_id):
            spark.streams.active[0].explain()
            write(batch, batch_id)
        return step

    J.bank_balance_stream(spark, sf, new_run_dir(spark, "bank"), batch_writer=with_plan)
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_deposits_are_decoded_once(spark, tmp_path, capsys):
    """Made-up deposits: balances and rejects read what was decoded, also when a batch is run again."""
    def with_plan(write):
        def step(batch, batch_id):
            spark.streams.active[0].explain()
            write(batch, batch_id)
        return step

    rows = [(i, at("10:00:00"), 0, 1, i, "acc", value) for i, value in enumerate(['{"amount": 5, "time": "2031-03-09T12:00:00Z"}', "no JSON"])]
    root, work = write_tables(spark, tmp_path, {"bank_transactions": rows}), new_run_dir(spark, "bank")
    assert tuple(J.bank_balance_stream(spark, root, work, batch_writer=with_plan).first())[:3] == ("acc", 1, 5)
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "parse_json" not in plan.lower() and "parsejson" not in plan.lower()
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rejects.columns == [*read_log(spark, root, "bank_transactions").columns, "malformed", "name", "amount", "time", "event_time"]
    assert [(r["seq"], r["value"], r["malformed"]) for r in rejects.collect()] == [(1, "no JSON", True)]


def test_parts_of_a_log_read_only_their_range(spark, tmp_path, capsys):
    """Positions this large are no longer exact as doubles; still each row is in one part."""
    first = 223849277516220544
    spark.range(first, first + 3000).withColumnRenamed("id", "seq").write.parquet(f"{tmp_path}/log")
    parts = log_chunks(spark.read.parquet(f"{tmp_path}/log"), 3)
    ranges = [(r["a"], r["b"] + 1) for r in (p.selectExpr("min(seq) a", "max(seq) b").first() for p in parts)]
    assert ranges[0][0] == first and ranges[-1][1] == first + 3000 and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(p.count() for p in parts) == 3000
    parts[1].explain()
    assert "GreaterThanOrEqual(seq," in capsys.readouterr().out


def test_redeliveries_within_and_beyond_the_horizon(spark, tmp_path):
    """Made-up deposits of one producer; send 1 comes again after ten minutes and after four days."""
    from datetime import timedelta

    root = write_tables(spark, tmp_path, {"bank_transactions": []})
    schema = read_log(spark, root, "bank_transactions").schema
    for i, (send, later) in enumerate([(1, timedelta()), (1, timedelta(minutes=10)), (2, timedelta(days=2)), (3, timedelta(days=3)), (1, timedelta(days=4))]):
        spark.createDataFrame([(i, at("10:00:00") + later, 0, 1, send, "acc", "{}")], schema).coalesce(1).write.mode("append").parquet(f"{root}/in/bank_transactions.parquet")
    kept = J.dedup_sends_stream(spark, f"{root}/in", new_run_dir(spark, "sends"), max_files=1)
    assert sorted(r["producer_seq"] for r in kept.collect()) == [1, 1, 2, 3]


def test_lookup_join_stream_broadcast_or_not(spark, sf):
    expected = profiles.join_lookup_left(spark, sf)
    for limit in (10**9, 0):  # broadcast the table, then force the shuffle join
        got = J.lookup_join_stream(spark, sf, new_run_dir(spark, "lookup"), broadcast_rows=limit)
        _same(got, expected, f"lookup {limit}")
