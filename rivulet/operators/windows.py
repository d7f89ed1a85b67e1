"""Event-time windows with the late-data rules of keyed stream processing.

Each row carries ``event_time`` and ``stream_time``: the highest event time
seen before it in its source partition (see
:func:`rivulet.sources.feeds.timed_feed`). Lateness is then a column
comparison, evaluated in parallel on every row:

* retention: a row is dropped once stream time has passed its window end by
  the retention period (24 hours by default);
* grace: a row is dropped when stream time is past its window end plus the
  grace period; a window is final once the partition's last stream time has
  reached its end plus grace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running

DAY = "24 hours"


def with_window(df: DataFrame, size: str, slide: str | None = None, time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch-aligned; a sliding
    window gives one row per window holding the event)."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def plus(ts: Column, interval: str) -> Column:
    return ts + F.expr(f"INTERVAL {interval}")


def past_retention(retention: str = DAY) -> Column:
    """Stream time has reached window end plus retention."""
    return F.coalesce(F.col("stream_time") >= plus(F.col("window_end"), retention), F.lit(False))


def past_grace(grace: str) -> Column:
    """Stream time is strictly past window end plus grace."""
    return F.coalesce(F.col("stream_time") > plus(F.col("window_end"), grace), F.lit(False))


def count_windows(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    """``keys, window_start, window_end, n`` plus any extra aggregates, and
    ``latest``: the highest event time counted in the window."""
    extra = [c.alias(name) for name, c in aggs.items()]
    return df.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), *extra, F.max("event_time").alias("latest")
    )


def closed_windows(counts: DataFrame, grace: str, partition_col: str = "partition") -> DataFrame:
    """Keep windows whose end plus grace is at or before their partition's
    final stream time.

    The line holding a partition's highest event time is never late, so the
    final stream time is the highest ``latest`` over the partition's counted
    windows: no second pass over the lines is needed. The per-partition table
    has one row per source partition, a size bounded by the source's
    partition count, so it is broadcast.
    """
    final = counts.groupBy(partition_col).agg(F.max("latest").alias("_final"))
    joined = counts.join(F.broadcast(final), partition_col)
    return joined.where(plus(F.col("window_end"), grace) <= F.col("_final")).drop("_final")


def outages(beats: DataFrame, most: int = 2) -> DataFrame:
    """``key, outage_start, outage_end, minutes, silent_minutes, beats``: runs of
    minutes with at most ``most`` of a key's ``beats(key, event_time)``.

    Only minutes between those of a key's first and last beat count. They lie
    between two minutes that bound a run: with more beats, or the first or last
    one. So minutes without a beat are counted and never made into rows.
    """
    minutes = beats.groupBy("key", F.floor(F.unix_seconds("event_time") / 60).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    ends = minutes.groupBy("key").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    marked = minutes.join(ends, "key").withColumn("bound", (F.col("n") > most) | F.col("m").isin(F.col("first"), F.col("last")))
    since = running(marked, ["key"], ["m"], [Running("since", "last", F.when(F.col("bound"), F.col("m")))], inclusive=False)
    weak = since.where("not bound").groupBy("key", "since").agg(F.count(F.lit(1)).alias("heard"), F.sum("n").alias("beats"))
    runs = since.where("bound and m > since + 1").select("key", "since", (F.col("m") - F.col("since") - 1).alias("minutes"), "m")
    heard, of_beats = (F.coalesce(c, F.lit(0)) for c in ("heard", "beats"))
    return runs.join(weak, ["key", "since"], "left").select(
        "key", F.timestamp_seconds((F.col("since") + 1) * 60).alias("outage_start"), F.timestamp_seconds(F.col("m") * 60).alias("outage_end"),
        "minutes", (F.col("minutes") - heard).alias("silent_minutes"), of_beats.alias("beats"))


def lag_summary(lags: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, lines, late, p99_ms, p999_ms, max_ms`` from ``lags(keys, lag_ms, n)``,
    which says how many lines lag by how much.

    The quantiles are exact: the smallest lags that at least 99% and 99.9% of
    the lines don't exceed. A running count over the distinct lags finds them,
    so no task holds all lags of a key. There is one summary row per key.
    """
    totals = lags.groupBy(*keys).agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("lag_ms") > 0, F.col("n")).otherwise(0)).alias("late"), F.max("lag_ms").alias("max_ms"))
    upto = running(lags, keys, ["lag_ms"], [Running("upto", "sum", F.col("n"))]).join(totals, keys)
    enough = {"p99_ms": F.col("upto") * 100 >= F.col("lines") * 99, "p999_ms": F.col("upto") * 1000 >= F.col("lines") * 999}
    return upto.groupBy(*keys, "lines", "late", "max_ms").agg(
        *[F.min(F.when(reached, F.col("lag_ms"))).alias(name) for name, reached in enough.items()]).select(
        *keys, "lines", "late", *enough, "max_ms")
