"""Windows and sessions on a stream by the rules of the batch jobs.

Spark's watermark is global. The late-data rules of the feed jobs are per
source partition: each line meets the stream time that its own partition had
reached. That time is carried from one micro-batch to the next, together with
the windows or sessions that are still open; each is written once, when its
partition's stream time closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import sessions as S
from rivulet.operators.windows import count_windows, plus, with_window
from rivulet.sources import feeds as FD
from rivulet.streaming.carried import Before, CarriedState
from rivulet.streaming.runs import run, source

PARTITION_TIMES = {"times": (["partition"], "partition INT, stream_time TIMESTAMP")}
WINDOW_COUNTS = "partition INT, key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT"
SESSIONS = "key STRING, session_start TIMESTAMP, session_end TIMESTAMP, n BIGINT"
REJECTS = "seq BIGINT, partition INT, line STRING, reason STRING"


def timed_batch(lines: DataFrame, name: str, before: Before) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The timed lines of a micro-batch, those that can't become timed records
    (with the first reason), and the stream time that each partition reached."""
    times = before("times")
    decoded = before.hold(FD.decode_feed(FD.split_keyed_lines(lines), FD.FEED_FIELDS[name]))
    timed = FD.with_event_time(decoded, carried=times)
    why = F.when(~F.col("has_separator"), F.lit("no_separator")).otherwise(F.lit("bad_payload"))
    rejects = decoded.where(~F.col("decoded")).select("seq", "partition", "line", why.alias("reason")).unionByName(
        timed.where(~F.col("timed")).select("seq", "partition", "line", F.lit("bad_time").alias("reason")))
    kept = timed.where("timed").select("seq", "partition", "key", "event_time", "stream_time", "fallback")
    reached = kept.where("not fallback").groupBy("partition").agg(F.max("event_time").alias("stream_time"))
    reached = times.unionByName(reached).groupBy("partition").agg(F.max("stream_time").alias("stream_time"))
    return kept, rejects, reached


def is_past(bound: str, extra: str, at_bound: bool):
    """Whether a line's partition had passed ``bound`` plus ``extra`` before it."""
    end = plus(F.col(bound), extra)
    return F.coalesce(F.col("stream_time") >= end if at_bound else F.col("stream_time") > end, F.lit(False))


def closed_windows_stream(spark: SparkSession, root: str, work: str, name: str, size_ms: int, grace_ms: int,
                          drop_at_bound: bool, trigger: str = "availableNow", max_files: int | None = None) -> DataFrame:
    """``partition, key, window_start, window_end, n`` of each closed window of a
    feed, written once per window. A line is late when its partition's stream
    time is past (``drop_at_bound``: at or past) its window end plus grace.
    Lines without a timed record go to ``rejects``."""
    grace = f"{grace_ms} milliseconds"
    out = CarriedState(f"{work}/out", ["closed", "rejects"], keyed=PARTITION_TIMES, whole={"open": WINDOW_COUNTS})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        timed, rejects, times = timed_batch(lines, name, before)
        kept = with_window(timed, f"{size_ms} milliseconds").where(~is_past("window_end", grace, drop_at_bound))
        keys = ["partition", "key", "window_start", "window_end"]
        counts = count_windows(kept, ["partition", "key"]).select(*keys, "n").unionByName(before("open"))
        counts = counts.groupBy(*keys).agg(F.sum("n").alias("n")).join(times, "partition")
        closed = plus(F.col("window_end"), grace) <= F.col("stream_time")
        counts = before.hold(counts.withColumn("closed", F.coalesce(closed, F.lit(False))))
        return {"closed": counts.where("closed").select(*keys, "n"), "open": counts.where("not closed").select(*keys, "n"),
                "times": times, "rejects": rejects}

    run(source(spark, root, name, max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out.read(spark, "closed", WINDOW_COUNTS)


def window_counts_stream(spark: SparkSession, root: str, work: str, name: str, size_ms: int, retention_ms: int,
                         trigger: str = "availableNow", max_files: int | None = None) -> CarriedState:
    """Counts per record key and window, kept current: state ``counts``.

    Each micro-batch writes, in one commit, the new count of every window that
    it changed, one line of text for each of these updates (``log``), and the
    lines that can't become timed records with the reason (``rejects``). A line
    is dropped once its partition's stream time has reached its window end plus
    ``retention_ms``.
    """
    out = CarriedState(f"{work}/out", ["rejects", "log"], keyed={**PARTITION_TIMES, "counts": (
        ["key", "window_start", "window_end"], "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT")})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        timed, rejects, times = timed_batch(lines, name, before)
        kept = with_window(timed, f"{size_ms} milliseconds").where(~is_past("window_end", f"{retention_ms} milliseconds", True))
        keys = ["key", "window_start", "window_end"]
        added = count_windows(kept, ["key"]).select(*keys, F.col("n").alias("added"))
        counts = before.hold(added.join(before("counts"), keys, "left").select(*keys, (F.coalesce("n", F.lit(0)) + F.col("added")).alias("n")))
        line = F.format_string("window %s [%s, %s) count %d", "key", F.col("window_start").cast("string"), F.col("window_end").cast("string"), "n")
        return {"counts": counts, "log": counts.select(line.alias("log_line")), "rejects": rejects, "times": times}

    run(source(spark, root, name, max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out


def click_sessions_stream(spark: SparkSession, root: str, work: str, gap_ms: int = S.FIVE_MINUTES_MS, retention: str = "24 hours",
                          trigger: str = "availableNow", max_files: int | None = None) -> CarriedState:
    """Click sessions per record key: each is written to ``closed`` once no click
    can join it any more, and until then is in the state ``open``.

    A click more than ``retention`` behind its partition's stream time is
    dropped. So a session is closed when it ended more than the gap before
    that bound in every partition that has been seen. Until then clicks of
    later batches extend it, or join it with another.
    """
    out = CarriedState(f"{work}/out", ["closed", "rejects"], keyed=PARTITION_TIMES, whole={"open": SESSIONS})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        timed, rejects, times = timed_batch(lines, "click_feed", before)
        found = S.sessions(timed.where(~is_past("event_time", retention, False)), gap_ms=gap_ms)
        every = before.hold(S.merged_sessions(found.unionByName(before("open")), gap_ms=gap_ms))
        slowest = times.agg(F.min("stream_time")).first()[0]
        last_open = F.lit(slowest).cast("timestamp") - F.expr(f"INTERVAL {retention}") - F.expr(f"INTERVAL {gap_ms} milliseconds")
        closed = F.coalesce(F.col("session_end") < last_open, F.lit(False))
        return {"closed": every.where(closed), "open": every.where(~closed), "times": times, "rejects": rejects}

    run(source(spark, root, "click_feed", max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out
