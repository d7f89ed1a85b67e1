"""Changelogs read as tables: the latest value per key wins and a null value
deletes the key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running


def latest_per_key(df: DataFrame, key: str = "key", order: str = "seq", keep_deleted: bool = False) -> DataFrame:
    """One row per non-null ``key``: the row with the highest ``order``.

    Rows whose latest value is null (a delete) are dropped unless
    ``keep_deleted``, which a downstream upsert needs to pass deletes on.
    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one row per map task, not one task.
    """
    others = [c for c in df.columns if c != key]
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
        .select(key, "_latest.*")
    )
    if keep_deleted:
        return latest
    return latest.where(F.col("value").isNotNull()) if "value" in others else latest


def read_as_table(changelog: DataFrame) -> DataFrame:
    """``key, value, seq`` of every live key of a ``seq, ts, key, value`` log."""
    return latest_per_key(changelog.select("key", "value", "seq")).select("key", "value", "seq")


def version_history(df: DataFrame) -> DataFrame:
    """``seq, key, profile, valid_from, valid_to``: every version of a changelog's
    values with the times at which it began and ended (null: in force).

    Rows count in the order of ``(ts, seq)``; one that repeats the value before
    it changes nothing, and a null value ends a version without a new one.
    """
    rows = df.where(F.col("key").isNotNull()).select("seq", "key", "value", "ts", F.unix_micros("ts").alias("t"))
    before = running(rows, ["key"], ["t", "seq"], [Running("before", "last", F.struct("value"))], inclusive=False)
    changes = before.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    # The next change is the last one before in the opposite order.
    back = changes.withColumn("t", -F.col("t")).withColumn("back", -F.col("seq"))
    ended = running(back, ["key"], ["t", "back"], [Running("valid_to", "last", F.col("ts"))], inclusive=False)
    return ended.where(F.col("value").isNotNull()).select("seq", "key", F.col("value").alias("profile"), F.col("ts").alias("valid_from"), "valid_to")
