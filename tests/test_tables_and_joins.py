"""Changelog tables, point-in-time enrichment, votes, balances and routing."""

import datetime as dt
import json

from rivulet.plans import bank, profiles, votes
from rivulet.plans import jobs
from rivulet.operators import bank as B
from tests.tables import arrivals, at, write_tables

# Made up: a customer without a profile gets one, loses it and gets another; a second changes theirs; a third never has one.
SCENARIO = [
    (1, "purchase", "kim", "x1"), (2, "profile", "kim", "gold"), (3, "purchase", "kim", "x2"), (4, "profile", "kim", None),
    (5, "purchase", "kim", "x3"), (6, "profile", "kim", "silver"), (7, "profile", "lou", "iron"), (8, "purchase", "kim", "x4"),
    (9, "profile", "lou", "steel"), (10, "purchase", "lou", "x5"), (11, "purchase", "max", "x6"), (12, "profile", "kim", None),
    (13, "purchase", "lou", "x7"),
]


def _scenario_root(spark, tmp_path):
    ts = arrivals(len(SCENARIO) + 1)
    prof = [(s, ts[s], k, v) for s, side, k, v in SCENARIO if side == "profile"]
    buys = [(s, ts[s], k, v) for s, side, k, v in SCENARIO if side == "purchase"]
    return write_tables(spark, tmp_path, {"profile_updates": prof, "purchases": buys})


def test_point_in_time_enrichment(spark, tmp_path):
    root = _scenario_root(spark, tmp_path)
    left = {r.seq: r.profile for r in profiles.join_asof_left(spark, root).collect()}
    assert left == {1: None, 3: "gold", 5: None, 8: "silver", 10: "steel", 11: None, 13: "steel"}
    assert sorted(r.seq for r in profiles.join_asof_inner(spark, root).collect()) == [3, 8, 10, 13]
    texts = {r.seq: r.joined for r in profiles.join_asof_left(spark, root).collect()}
    assert texts[3] == "Purchase=x2,UserInfo=[gold]" and texts[11] == "Purchase=x6,UserInfo=null"


def test_lookup_against_the_final_table(spark, tmp_path):
    root = _scenario_root(spark, tmp_path)
    assert [(r.key, r.value) for r in profiles.source_table(spark, root).collect()] == [("lou", "steel")]
    inner = sorted((r.seq, r.profile) for r in profiles.join_lookup_inner(spark, root).collect())
    assert inner == [(10, "steel"), (13, "steel")]
    assert profiles.join_lookup_left(spark, root).count() == 7


def test_streamed_enrichment_equals_batch(spark, tmp_path):
    root = _scenario_root(spark, tmp_path)
    out = jobs.purchase_enrichment_job(spark, root)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, profiles.join_asof_left(spark, root).collect()))


VOTES = ["ann,blue", "Ben,GREEN", "ann,red", "cy,red", "ben,yellow", "no comma", "dee, red", "cy,red,extra", "eve,"]


def _votes_root(spark, tmp_path):
    ts = arrivals(len(VOTES))
    return write_tables(spark, tmp_path, {"colour_votes": [(i + 1, ts[i], None, v) for i, v in enumerate(VOTES)]})


def test_votes(spark, tmp_path):
    root = _votes_root(spark, tmp_path)
    assert sorted(r.seq for r in votes.parse_votes(spark, root).collect()) == [1, 2, 3, 4, 8]
    assert {r.colour: r.n for r in votes.favourite_colour(spark, root).collect()} == {"blue": 0, "green": 1, "red": 2}
    trail = {}
    for r in votes.latest_value_changelog(spark, root).orderBy("seq", "step").collect():
        trail.setdefault(r.colour, []).append(r.n)
    assert trail == {"blue": [1, 0], "green": [1], "red": [1, 2, 1, 2]}
    flips = {r.user: (r.votes, r.changes, r.current) for r in votes.vote_flip_counts(spark, root).collect()}
    assert flips == {"ann": (2, 1, "red"), "ben": (1, 0, "green"), "cy": (2, 0, "red")}


def test_streamed_favourites_equal_batch(spark, tmp_path):
    root = _votes_root(spark, tmp_path)
    streamed = {r.colour: r.n for r in jobs.favourite_colour_job(spark, root).collect()}
    assert streamed == {"blue": 0, "green": 1, "red": 2}


def _deposit(seq, key, amount, time, producer_seq=None):
    value = json.dumps({"name": key, "amount": amount, "time": time})
    return (seq, at("10:00:00") + dt.timedelta(seconds=seq), 0, 7, producer_seq or seq, key, value)


def test_balance_state_after_each_deposit(spark, tmp_path):
    rows = [_deposit(1, "a", 40, "2031-03-09T10:00:05Z"), _deposit(2, "b", 0, "2031-03-09T10:00:06Z"),
            _deposit(3, "a", 99, "2031-03-09T10:00:01Z"), _deposit(4, "a", 1, "2031-03-09T10:00:09.123456Z")]
    root = write_tables(spark, tmp_path, {"bank_transactions": rows})
    trail = [(r.seq, r["count"], r.balance, r.time) for r in bank.bank_balance_changelog(spark, root).orderBy("seq").collect()]
    assert trail == [(1, 1, 40, "2031-03-09T10:00:05Z"), (2, 1, 0, "2031-03-09T10:00:06Z"),
                     (3, 2, 139, "2031-03-09T10:00:05Z"), (4, 3, 140, "2031-03-09T10:00:09.123Z")]


def test_amount_readings(spark):
    values = ['{"amount": 12}', '{"amount": "12"}', '{"amount": 12.7}', '{"amount": -3.7}', '{"amount": "x"}', '{"amount": "-3.9"}', '{"amount": 3000000000}',
              '{"amount": null}', '{"name": "n"}', '[1, 2]', '{"amount": 1', None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.amount, r.malformed) for r in B.decode_deposits(df).collect()]
    assert got == [(12, False), (12, False), (12, False), (-3, False), (0, False), (-3, False), (3_000_000_000, False), (None, False), (None, False),
                   (None, True), (None, True), (None, True)]


def test_large_deposits_and_late_times(spark, tmp_path):
    rows = [_deposit(1, "a", 3_000_000_000, "2031-03-09T10:00:05Z"), _deposit(2, "a", "3000000000", "2031-03-09T10:00:04.5Z")]
    root = write_tables(spark, tmp_path, {"bank_transactions": rows})
    for job in (bank.bank_balance, jobs.bank_balance_job):
        assert [(r["count"], r.balance) for r in job(spark, root).collect()] == [(2, 6_000_000_000)]
    assert [(r.seq, r.behind_ms) for r in bank.balance_time_regressions(spark, root).collect()] == [(2, 500)]


def test_redelivered_sends_count_once(spark, tmp_path):
    # made-up sends: (producer, sequence, payload) p/0/x twice, p/1/x and q/0/x
    x = '{"name": "a", "amount": 5, "time": "2031-03-09T10:00:00Z"}'
    rows = [(1, at("10:00:00"), 0, 1, 0, "a", x), (2, at("10:00:01"), 0, 1, 0, "a", x),
            (3, at("10:00:02"), 0, 1, 1, "a", x), (4, at("10:00:03"), 0, 2, 0, "a", x)]
    root = write_tables(spark, tmp_path, {"bank_transactions": rows})
    assert sorted(r.seq for r in bank.dedup_retries(spark, root).collect()) == [1, 3, 4]
    assert [(r["count"], r.balance) for r in jobs.bank_balance_job(spark, root).collect()] == [(3, 15)]


def _invoice(seq, number, ctype, dtype, total, items):
    address = ("1 Road", "Pune", "MH", "411001", "9999999999")  # made-up address
    item = ("I1", "thing", 175.0, 1, 175.0)
    return (seq, at("10:00:00"), "S1", number, 1930816800000, "S1", "P1", "4111-made-up", ctype, float(total), items,
            "CARD", float(total), 1.0, 1.0, 0.5, dtype, address, [item] * items)


def test_transactions_commit_or_vanish(spark, tmp_path):
    rows, seq = [], 0
    for txn, marker in [(1, "COMMIT"), (2, "ABORT")]:
        for topic in ["ledger-main", "ledger-audit"]:
            for key in ["1", "2"]:
                seq += 1
                rows.append((seq, at("10:00:00") + dt.timedelta(seconds=seq), 5, txn, topic, key, "{}", None))
        seq += 1
        rows.append((seq, at("10:00:00") + dt.timedelta(seconds=seq), 5, txn, None, None, None, marker))
    seq += 1
    rows.append((seq, at("10:01:00"), 6, 3, "ledger-main", "9", "{}", None))  # never resolved
    root = write_tables(spark, tmp_path, {"txn_log": rows})
    published = jobs.publish_atomic(spark, root).collect()
    assert sorted((r.topic, r.txn_id) for r in published) == [("ledger-audit", 1)] * 2 + [("ledger-main", 1)] * 2
    from rivulet.plans import ledger

    out = {r.producer_id: tuple(r)[1:] for r in ledger.transaction_outcomes(spark, root).collect()}
    assert out == {5: (1, 1, 0, 4, 4), 6: (0, 0, 1, 0, 1)}


def test_amounts_are_decimal_numbers(spark, tmp_path):
    values = ["sku=a;amount=19.5", "amount=NaN", "amount=1d", "amount=Infinity;qty=1", "amount=", "qty=2", "amount=-2e1;x", "amount=.5"]
    ts = arrivals(len(values))
    root = write_tables(spark, tmp_path, {"purchases": [(i, ts[i], "kim", v) for i, v in enumerate(values)]})
    assert [tuple(r) for r in profiles.aggregate_by_key(spark, root).collect()] == [("kim", 8, 0.0, "amount=.5")]
