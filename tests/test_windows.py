"""Event-time windows, sessions and heartbeats on the sample feeds."""

import datetime as dt
from collections import Counter

from rivulet.plans import feeds
from tests.tables import at, write_tables

INVOICES = [  # made up: (key, invoice, time, total) in arrival order
    ("north", 7, "10:00:30", 12.5), ("south", 8, "10:01:20", 40), ("north", 9, "10:01:50", 3), ("north", 10, "10:03:05", 8),
    ("south", 11, "10:05:00", 21), ("north", 12, "10:06:40", 5), ("south", 13, "10:08:59", 2),
]


def _line(key, number, created, total):
    return f'{key}:{{"InvoiceNumber": {number}, "CreatedTime": "{created}", "StoreID": "north", "TotalAmount": {total}}}'


def _invoice_root(spark, tmp_path, extra=()):
    rows = [(k, n, f"2031-03-09T{t}.00Z", a) for k, n, t, a in INVOICES] + list(extra)
    lines = [(i + 1, at("11:00:00") + dt.timedelta(seconds=i), 0, _line(*r)) for i, r in enumerate(rows)]
    lines.append((len(lines) + 1, at("11:00:30"), 0, "   "))  # blank lines are skipped
    return write_tables(spark, tmp_path, {"invoice_feed": lines})


def _counts(df):
    return {(r.key, r.window_start.strftime("%H:%M")): r.n for r in df.collect()}


def test_tumbling_groups_by_record_key(spark, tmp_path):
    root = _invoice_root(spark, tmp_path)
    assert _counts(feeds.invoice_windows(spark, root)) == {
        ("north", "10:00"): 3, ("north", "10:05"): 1, ("south", "10:00"): 1, ("south", "10:05"): 2}


def test_hopping_windows(spark, tmp_path):
    root = _invoice_root(spark, tmp_path)
    # An invoice is in the five windows that begin in its minute or the four before.
    expected = Counter((key, (at(time) - dt.timedelta(minutes=back)).strftime("%H:%M")) for key, _, time, _ in INVOICES for back in range(5))
    assert _counts(feeds.window_hopping(spark, root)) == expected


def test_grace_drops_a_line_past_window_end_plus_grace(spark, tmp_path):
    root = _invoice_root(spark, tmp_path, [("north", 14, "2031-03-09T10:04:30Z", 10)])
    counted = [{(r.key, r.window_start.strftime("%H:%M")): r.n for r in feeds.window_grace(spark, root, grace).collect()}
               for grace in ("2 minutes", "4 minutes")]
    assert [n[("north", "10:00")] for n in counted] == [3, 4]
    report = feeds.late_invoice_report(spark, root).collect()
    assert [(r.key, r.late, r.max_behind_ms) for r in report] == [("north", 1, 269_000)]


def test_epoch_time_falls_back_to_latest_time_of_the_partition(spark, tmp_path):
    root = _invoice_root(spark, tmp_path, [("north", 15, "1970-01-01T00:00:00Z", 5)])
    rows = feeds.assign_event_time(spark, root).orderBy("seq").collect()
    assert rows[-1].fallback and rows[-1].event_time == at("10:08:59")
    assert not any(r.fallback for r in rows[:-1])


def test_first_line_at_epoch_is_rejected(spark, tmp_path):
    # made-up broken lines: an epoch time first in its partition, a bare date,
    # no separator, and an unknown field
    lines = [(1, at("11:00:00"), 0, _line("S", 1, "1970-01-01T00:00:00Z", 5)),
             (2, at("11:00:01"), 0, _line("S", 2, "2031-03-09", 5)),
             (3, at("11:00:02"), 0, "no separator here"),
             (4, at("11:00:03"), 0, 'S:{"InvoiceNumber": 1, "Cashier": "x"}')]
    root = write_tables(spark, tmp_path, {"invoice_feed": lines, "click_feed": [], "heartbeat_feed": []})
    reasons = {r.seq: r.reason for r in feeds.feed_rejects(spark, root).collect()}
    assert reasons == {1: "bad_time", 2: "bad_time", 3: "no_separator", 4: "bad_payload"}


def _clicks_root(spark, tmp_path, events):
    lines = []
    for i, (user, t) in enumerate(events):
        payload = f'{{"UserID": "{user}", "CreatedTime": "2031-03-09T{t}Z", "CurrentLink": "/a", "NextLink": "/b"}}'
        lines.append((i + 1, at("11:00:00") + dt.timedelta(seconds=i), 0, f"{user}:{payload}"))
    return write_tables(spark, tmp_path, {"click_feed": lines})


def test_late_clicks_close_gaps(spark, tmp_path):
    """Three bursts of one user become one session when late clicks fill both gaps, and two when they fill one."""
    bursts = [("pia", t) for t in ("14:00:10", "14:02:00", "14:10:30", "14:19:00", "14:19:45")]
    fillers = [("pia", "14:15:00"), ("pia", "14:06:20")]
    found = []
    for late in range(3):
        root = _clicks_root(spark, tmp_path, bursts + fillers[:late])
        found.append(sorted((r.session_start.strftime("%H:%M:%S"), r.n) for r in feeds.click_sessions(spark, root).collect()))
    assert found == [[("14:00:10", 2), ("14:10:30", 1), ("14:19:00", 2)], [("14:00:10", 2), ("14:10:30", 4)], [("14:00:10", 7)]]
    stats = feeds.session_stats_per_user(spark, root).first()
    assert (stats.key, stats.sessions, stats.clicks, stats.longest_ms) == ("pia", 1, 7, 1_175_000)


def test_session_gap_boundary(spark, tmp_path):
    root = _clicks_root(spark, tmp_path, [("A", "10:00:00"), ("A", "10:05:00"), ("B", "10:00:00"),
                                          ("B", "10:05:00.001")])
    n = {k: len([r for r in feeds.click_sessions(spark, root).collect() if r.key == k]) for k in "AB"}
    assert n == {"A": 1, "B": 2}


def _beats_root(spark, tmp_path, times):
    lines = [(i + 1, at("11:00:00") + dt.timedelta(seconds=i), 0, f'55:{{"AppID": 55, "CreatedTime": "2031-03-09T{t}Z"}}') for i, t in enumerate(times)]
    return write_tables(spark, tmp_path, {"heartbeat_feed": lines})


def test_heartbeat_verdicts_only_for_closed_minutes(spark, tmp_path):
    root = _beats_root(spark, tmp_path, ["10:20:05", "10:20:25", "10:20:45", "10:21:10", "10:22:01", "10:22:20", "10:22:41", "10:22:59", "10:23:30"])
    got = sorted((r.window_start.strftime("%H:%M"), r.n, r.status) for r in feeds.heartbeat_verdicts(spark, root).collect())
    assert got == [("10:20", 3, "alive"), ("10:21", 1, "failed"), ("10:22", 4, "alive")]
    days = feeds.heartbeat_failed_minutes(spark, root).collect()
    assert [(r.key, r.alive, r.failed) for r in days] == [("55", 2, 1)]


def test_silent_minutes_lie_between_beats(spark, tmp_path):
    root = _beats_root(spark, tmp_path, ["10:20:05", "10:24:00", "10:21:59", "10:25:10"])
    silent = feeds.heartbeat_silent_minutes(spark, root).orderBy("window_start").collect()
    assert [tuple(r) for r in silent] == [("55", at("10:22:00"), at("10:23:00")), ("55", at("10:23:00"), at("10:24:00"))]
