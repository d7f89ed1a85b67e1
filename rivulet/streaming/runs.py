"""Starting streams over logs, and bringing logs in part by part."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from rivulet.session import use_utc
from rivulet.sources.tables import read_log, stream_log

WITHOUT_DATA = "spark.sql.streaming.noDataMicroBatches.enabled"
T = TypeVar("T")


def run(writer, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Start a stream writer and wait until it has consumed what is there."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if trigger == "once" else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def source(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A log as a stream. Jobs that depend on the order of a log see what has
    arrived as one micro-batch, whatever files it lies in; set ``max_files``
    only for logs whose files were written in order."""
    use_utc(spark)
    return stream_log(spark, root, name, max_files_per_trigger=max_files)


def _least_whole(bound: float) -> int:
    """The least whole number that, read as a double, is not below ``bound``."""
    whole = math.ceil(bound)
    while float(whole - 1) >= bound:
        whole -= 1
    return whole


def log_chunks(df: DataFrame, parts: int, order: str = "seq") -> list[DataFrame]:
    """Cut a log into ``parts`` consecutive ranges of ``order`` (by
    approximate quantiles), earliest first."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.001) if parts > 1 else []
    if isinstance(df.schema[order].dataType, IntegralType):  # Parquet skips what lies outside a range of whole numbers
        bounds = [_least_whole(b) for b in bounds]
    edges = [None, *sorted(set(bounds)), None]
    chunks = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) >= lo)
        if hi is not None:
            part = part.where(F.col(order) < hi)
        chunks.append(part)
    return chunks


def append_part(part: DataFrame, path: str) -> None:
    """Append a part of a log to the log at ``path``, dealt over as many files as
    there are cores. A range of a log often lies in one file, which one task
    would write, and one task of the stream decode."""
    part.repartition(part.sparkSession.sparkContext.defaultParallelism).write.mode("append").parquet(path)


def over_arrivals(spark: SparkSession, root: str, name: str, arrivals: str, parts: int, job: Callable[[str], T]) -> T:
    """Write a log under ``arrivals`` in ``parts`` parts, in log order, and run
    ``job(arrivals)`` after each, so that every part is one micro-batch.
    Returns what the last run returned.

    Only the last run adds a micro-batch without data, which closes what the
    watermark has passed; before that the next part's does, as in one long run.
    """
    use_utc(spark)
    chunks = log_chunks(read_log(spark, root, name), parts)
    before = spark.conf.get(WITHOUT_DATA)
    try:
        for i, chunk in enumerate(chunks, 1):
            append_part(chunk, f"{arrivals}/{name}.parquet")
            spark.conf.set(WITHOUT_DATA, before if i == len(chunks) else "false")
            result = job(arrivals)
    finally:
        spark.conf.set(WITHOUT_DATA, before)
    return result
