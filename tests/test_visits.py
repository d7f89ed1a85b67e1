"""Page traffic and purchase attribution on a few made-up clicks."""

import datetime as dt
import glob
import json
import os

import pytest

from rivulet.plans import feeds, jobs
from rivulet.session import work_root
from tests.tables import at, write_tables


def _click(key, hms, page):
    return f"{key}:" + json.dumps({"UserID": key, "CreatedTime": f"2031-03-09T{hms}Z", "CurrentLink": "x", "NextLink": page})


# Two visits of ann, the first with a click that arrives late, and one click of bob; three lines are no timed clicks.
LINES = [_click("ann", "10:00:00", "home"), _click("ann", "10:08:00", "cart"), "no click", _click("ann", "10:04:00", None), "  ",
         _click("bob", "10:01:00", "home"), _click("ann", "10:20:00.5", "help"), "ann:{}", 'ann:{"CreatedTime": "soon"}']


@pytest.fixture
def root(spark, tmp_path):
    clicks = [(i, at("11:00:00") + dt.timedelta(seconds=i), 0, line) for i, line in enumerate(LINES)]
    bought = [("ann", "09:59:59"), ("ann", "10:00:00"), ("ann", "10:15:00"), ("ann", "10:20:00.4"), ("ann", "10:20:00.5"), ("cat", "10:30:00"), (None, "10:30:00")]
    return write_tables(spark, tmp_path, {
        "click_feed": clicks, "purchases": [(i, at(hms), key, f"sku={i}") for i, (key, hms) in enumerate(bought)]})


def _runs(spark, job):
    return set(glob.glob(os.path.join(work_root(spark).removeprefix("file:"), f"{job}-*")))


def test_page_traffic(spark, root):
    before = _runs(spark, "page_traffic_job")
    found = jobs.page_traffic_job(spark, root)
    assert found.columns == ["page", "views", "entries", "exits", "bounces"]
    assert {tuple(r) for r in found.collect()} == {
        ("home", 2, 2, 1, 1), (None, 1, 0, 0, 0), ("cart", 1, 0, 1, 0), ("help", 1, 1, 1, 1)}
    run, = _runs(spark, "page_traffic_job") - before
    rejects = {tuple(r) for r in spark.read.parquet(f"{run}/rejects").collect()}
    assert rejects == {tuple(r) for r in feeds.feed_rejects(spark, root, only="click_feed").drop("topic").collect()}
    assert {(r[0], r[3]) for r in rejects} == {(2, "no_separator"), (7, "bad_time"), (8, "bad_time")}


def test_purchases_and_the_visit_before(spark, root):
    rows = jobs.purchase_attribution_job(spark, root).orderBy("seq").collect()
    none = (None, None, None, None, 0)
    assert [tuple(r)[3:] for r in rows] == [
        none, ("home", at("10:00:00"), "home", at("10:00:00"), 1), ("cart", at("10:08:00"), "home", at("10:00:00"), 3),
        ("cart", at("10:08:00"), "home", at("10:00:00"), 3), ("help", at("10:20:00.5"), "help", at("10:20:00.5"), 1), none]
