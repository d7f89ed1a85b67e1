"""Activity sessions: per key, events closer than a gap form one session.

Sessions are found by two ordered scans per key in (event time, seq) order:
the previous event's time marks breaks (gap strictly larger than ``gap_ms``),
and the latest break at or before each event names its session. Both scans
are bucketed (see :mod:`rivulet.operators.scan`), so a very active key is
split across tasks; a late event that falls between two sessions simply
closes the gap and joins them, because the scan runs in event-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timefmt import ts_to_millis
from rivulet.operators.scan import Running, range_bucket_splits, running
from rivulet.session import work_root

FIVE_MINUTES_MS = 5 * 60 * 1000


def assign_sessions(df: DataFrame, key: str = "key", time_col: str = "event_time", tie: str = "seq",
                    gap_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Add ``t`` (epoch ms) and ``session_start_ms`` to each event.

    The events are read several times (bucket bounds and two scans), so they
    are written once to the session's checkpoint folder and later passes
    read that copy instead of recomputing the input.
    """
    work_root(df.sparkSession)
    events = df.withColumn("t", ts_to_millis(F.col(time_col))).checkpoint()
    splits = range_bucket_splits(events, "t")
    with_prev = running(events, [key], ["t", tie], [Running("_prev_t", "max", F.col("t"))], inclusive=False, splits=splits)
    breaks = with_prev.checkpoint().withColumn(
        "_break", F.col("_prev_t").isNull() | ((F.col("t") - F.col("_prev_t")) > F.lit(gap_ms))
    )
    started = running(breaks, [key], ["t", tie], [Running("session_start_ms", "max", F.when(F.col("_break"), F.col("t")))],
                      splits=splits)
    return started.drop("_prev_t", "_break")


def sessions(df: DataFrame, key: str = "key", time_col: str = "event_time", tie: str = "seq",
             gap_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """``key, session_start, session_end, n``: start and end are the first and
    last event of the session."""
    s = assign_sessions(df.select(key, time_col, tie), key, time_col, tie, gap_ms)
    return s.groupBy(key, "session_start_ms").agg(F.max("t").alias("_end"), F.count(F.lit(1)).alias("n")).select(
        key,
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"),
        "n",
    )


def merged_sessions(parts: DataFrame, key: str = "key", gap_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Join sessions (``key, session_start, session_end, n``) that lie no further
    apart than ``gap_ms``, as those of one key found in different batches may."""
    spans = parts.select(key, "n", ts_to_millis(F.col("session_start")).alias("t"), ts_to_millis(F.col("session_end")).alias("_end"))
    order = ["t", "_end"]
    seen = running(spans, [key], order, [Running("_reached", "max", F.col("_end"))], inclusive=False)
    begins = F.col("_reached").isNull() | ((F.col("t") - F.col("_reached")) > F.lit(gap_ms))
    placed = running(seen, [key], order, [Running("_start", "max", F.when(begins, F.col("t")))])
    return placed.groupBy(key, "_start").agg(F.max("_end").alias("_end"), F.sum("n").alias("n")).select(
        key, F.timestamp_millis("_start").alias("session_start"), F.timestamp_millis("_end").alias("session_end"), "n")


def session_stats(sessions_df: DataFrame, key: str = "key") -> DataFrame:
    """Per key: ``sessions``, ``clicks`` and ``longest_ms``."""
    length = F.unix_millis(F.col("session_end")) - F.unix_millis(F.col("session_start"))
    return sessions_df.groupBy(key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").cast("long").alias("clicks"),
        F.max(length).cast("long").alias("longest_ms"),
    )
