"""Demand forecasts: the rows and actual units against plain loops, the error
against the item's mean, and weekday factors on made-up totals."""

import datetime as dt
from collections import defaultdict

import pytest

from rivulet.operators.baskets import item_demand, weekday_factors
from rivulet.plans.jobs import item_demand_job
from rivulet.sources.tables import SCHEMAS, read_log


def test_forecasts_of_the_latest_week(spark, root_small):
    units, counted = defaultdict(int), set()
    days = set()
    for r in read_log(spark, root_small, "pos_invoices").select("seq", "ts", "InvoiceNumber", "InvoiceLineItems").orderBy("seq").collect():
        if r["InvoiceNumber"] is not None and r["InvoiceNumber"] in counted:
            continue
        counted.add(r["InvoiceNumber"])
        days.add(r["ts"].date())
        for item in r["InvoiceLineItems"] or []:
            if item is not None and item["ItemCode"] is not None:
                units[item["ItemCode"], r["ts"].date()] += item["ItemQty"] or 0
    first, last = min(days), max(days)
    start = last - dt.timedelta(6)
    week = [start + dt.timedelta(i) for i in range(7)]
    known = {code for code, day in units if day < start}
    found = item_demand_job(spark, root_small)
    assert found.columns == ["item_code", "day", "forecast", "sold"]
    rows = found.collect()
    assert {(r["item_code"], r["day"]): r["sold"] for r in rows} == {(c, d): units.get((c, d), 0) for c in known for d in week}
    assert len(rows) == 7 * len(known) and min(r["forecast"] for r in rows) >= 0
    history = (start - first).days
    mean = {c: sum(n for (code, day), n in units.items() if code == c and day < start) / history for c in known}
    error = sum((r["forecast"] - r["sold"]) ** 2 for r in rows)
    assert error <= 1.05 * sum((mean[r["item_code"]] - r["sold"]) ** 2 for r in rows)


def test_weekdays_count_only_where_they_differ():
    monday = dt.date(2031, 3, 10)
    busy = weekday_factors([200.0 if i % 7 == 5 else 100.0 + i % 3 for i in range(28)], monday)
    assert busy[5] == pytest.approx(200 / 115, abs=0.03) and busy[0] < 1
    noise = weekday_factors([100.0 + 10 * (i // 7 % 2) for i in range(28)], monday)
    assert noise == [1.0] * 7
    assert weekday_factors([], monday) == weekday_factors([5.0] * 6, monday) == [1.0] * 7


def test_no_invoices(spark):
    proof, coming = item_demand(spark.createDataFrame([], SCHEMAS["pos_invoices"]))
    assert proof.collect() == coming.collect() == []
