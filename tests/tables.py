"""Writing small hand-built log tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.runs import log_chunks

BASE = dt.datetime(2031, 3, 9, 10, 0, 0)


def at(hms: str) -> dt.datetime:
    """A time on the sample day, ``"10:01:08"`` or ``"10:01:08.5"``."""
    h, m, s = hms.split(":")
    sec = float(s)
    return BASE.replace(hour=int(h), minute=int(m), second=int(sec), microsecond=round((sec % 1) * 1e6))


def write_tables(spark, tmp_path, tables: dict[str, list[tuple]]) -> str:
    """Write each table under a fresh root with its declared schema; returns the root."""
    root = os.path.join(str(tmp_path), uuid.uuid4().hex[:8])
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def arrivals(n: int) -> list[dt.datetime]:
    """Increasing append times, one second apart."""
    return [BASE + dt.timedelta(seconds=i) for i in range(n)]


def replay_as_files(df: DataFrame, path: str, files: int, order: str = "seq") -> str:
    """Write a log as ``files`` Parquet files in ``order`` ranges, one write
    per range so that file times follow the log order; a file source with
    ``maxFilesPerTrigger`` then replays it in that many micro-batches.
    Returns the folder (use it as a table root with the log's name)."""
    for part in log_chunks(df, files, order):
        part.coalesce(1).write.mode("append").parquet(path)
    return path


def replay_together(logs: dict[str, DataFrame], root: str, files: int, order: str = "ts") -> str:
    """Replay several logs cut at common ``order`` bounds: file ``i`` of each
    log covers the same range and the files are written round by round, so a
    stream over all of them with ``maxFilesPerTrigger=1`` sees them advance
    together. Returns ``root``, holding ``<name>.parquet`` per log."""
    names = list(logs)
    first = logs[names[0]].select(order)
    union = first
    for name in names[1:]:
        union = union.unionByName(logs[name].select(order))
    probe = union.select(F.unix_micros(F.col(order)).alias("_o")) if dict(union.dtypes)[order] == "timestamp" \
        else union.select(F.col(order).alias("_o"))
    bounds = sorted(set(probe.approxQuantile("_o", [i / files for i in range(1, files)], 0.001))) if files > 1 else []
    edges = [None, *bounds, None]
    key = F.unix_micros(F.col(order)) if dict(union.dtypes)[order] == "timestamp" else F.col(order)
    for lo, hi in zip(edges[:-1], edges[1:]):
        for name in names:
            part = logs[name]
            if lo is not None:
                part = part.where(key >= lo)
            if hi is not None:
                part = part.where(key < hi)
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root
