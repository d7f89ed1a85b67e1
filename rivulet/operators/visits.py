"""Site visits: where they begin and end, and which one came before a purchase.

A visit is a run of one key's clicks, by event time and then ``seq``, without a
gap above five minutes. Clicks have ``key, seq, event_time, page``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import usable_facts
from rivulet.operators.scan import Running, running
from rivulet.operators.sessions import FIVE_MINUTES_MS, assign_sessions
from rivulet.session import work_root


def page_traffic(clicks: DataFrame, gap_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """``page, views, entries, exits, bounces``: clicks to each page, visits that
    began or ended with it, and visits of that one click."""
    placed = assign_sessions(clicks, gap_ms=gap_ms)
    step = F.struct("t", "seq")
    visits = placed.groupBy("key", "session_start_ms").agg(
        F.min_by("page", step).alias("entry"), F.max_by("page", step).alias("exit"), F.count(F.lit(1)).alias("n"))

    def seen(page, entries, exits, bounces):
        return F.struct(F.col(page).alias("page"), F.lit(0).alias("views"), F.lit(entries).alias("entries"),
                        F.lit(exits).alias("exits"), bounces.alias("bounces"))

    alone = F.when(F.col("n") == 1, 1).otherwise(0)
    ends = visits.select(F.inline(F.array(seen("entry", 1, 0, alone), seen("exit", 0, 1, F.lit(0)))))
    views = placed.select("page", F.lit(1).alias("views"), *[F.lit(0).alias(c) for c in ("entries", "exits", "bounces")])
    return views.unionByName(ends).groupBy("page").agg(*[F.sum(c).alias(c) for c in ("views", "entries", "exits", "bounces")])


def purchase_visits(purchases: DataFrame, clicks: DataFrame, gap_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """``seq, key, purchase, last_page, last_click, entry_page, visit_start, clicks``:
    each purchase with its key's latest click not after it, and the visit up to
    that click. Purchases without one have nulls and no clicks.

    One scan over the clicks numbers them and finds where visits begin; another over
    clicks and purchases together carries the last click and the last
    beginning forward, so no pairs are formed and a busy key is split across tasks.
    """
    work_root(clicks.sparkSession)
    timed = clicks.select("key", "seq", "page", F.unix_micros("event_time").alias("t")).checkpoint()
    before = running(timed, ["key"], ["t", "seq"], [Running("_prev_t", "max", F.col("t")), Running("_n", "count", F.lit(1))],
                     inclusive=False)
    click = F.struct("page", "t", F.coalesce("_n", F.lit(0)).alias("n"))
    begins = F.col("_prev_t").isNull() | (F.col("t") - F.col("_prev_t") > gap_ms * 1000)
    none = F.lit(None).cast("struct<page:string,t:bigint,n:bigint>")
    steps = before.select("key", "t", F.lit(0).alias("side"), "seq", click.alias("click"), F.when(begins, click).alias("entry"),
                          F.lit(None).cast("string").alias("purchase"))
    facts = usable_facts(purchases).select("key", F.unix_micros("ts").alias("t"), F.lit(1).alias("side"), "seq",
                                           none.alias("click"), none.alias("entry"), F.col("value").alias("purchase"))
    both = steps.unionByName(facts).checkpoint()
    scanned = running(both, ["key"], ["t", "side", "seq"],
                      [Running("last", "last", F.col("click")), Running("first", "last", F.col("entry"))])
    return scanned.where(F.col("side") == 1).select(
        "seq", "key", "purchase",
        F.col("last.page").alias("last_page"), F.timestamp_micros("last.t").alias("last_click"),
        F.col("first.page").alias("entry_page"), F.timestamp_micros("first.t").alias("visit_start"),
        F.coalesce(F.col("last.n") - F.col("first.n") + 1, F.lit(0)).alias("clicks"))
