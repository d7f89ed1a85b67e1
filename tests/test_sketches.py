"""Sketch-based estimates stay within their stated error of the exact values."""

import os

from pyspark.sql import functions as F

from rivulet.plans import feeds


def _check(est, exact, keys, est_col, exact_col):
    joined = est.join(exact, keys, "full").collect()
    assert joined, "no groups"
    for r in joined:
        e, x = r[est_col], r[exact_col]
        assert e is not None and x is not None, r
        if x <= 100:
            assert e == x, r
        else:
            assert abs(e - x) <= 0.05 * x, r


def test_distinct_users_per_page_hour(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    timed = feeds.timed(spark, sf, "click_feed")
    exact = timed.groupBy(F.col("NextLink").alias("page"), F.window("event_time", "1 hour").start.alias("window_start")) \
        .agg(F.countDistinct("UserID").alias("exact"))
    est = feeds.approx_distinct_users_per_page_hour(spark, sf)
    joined = est.join(exact, est["page"].eqNullSafe(exact["page"]) & (est["window_start"] == exact["window_start"]),
                      "full").collect()
    for r in joined:
        x, e = r["exact"] or 0, r["users_est"]
        assert e == x if x <= 100 else abs(e - x) <= 0.05 * x, r
