"""Removing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running


def drop_repeats_within(df: DataFrame, keys: list[str], horizon: str, time_col: str = "ts",
                        order: str = "seq", splits: list[float] | None = None) -> DataFrame:
    """Drop a row when another row with the same ``keys`` came earlier in
    ``order`` with a time at most ``horizon`` before it.

    The latest earlier time per key is an ordered scan; bucketing keeps a
    line repeated very many times from landing in one task.
    """
    scanned = running(df, keys, [order], [Running("_prev_time", "max", F.col(time_col))], inclusive=False, splits=splits)
    repeat = F.col("_prev_time").isNotNull() & (F.col("_prev_time") >= F.col(time_col) - F.expr(f"INTERVAL {horizon}"))
    return scanned.where(~repeat).drop("_prev_time")
