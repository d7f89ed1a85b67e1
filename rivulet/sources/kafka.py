"""Kafka topics as keyed logs.

A topic read through Spark's Kafka source becomes the same shape as the
Parquet logs: ``seq`` (the record's offset within its partition), ``ts``
(append time), ``partition``, ``key`` and ``value`` as text, plus ``topic``.
Offsets order records only within a partition, which is exactly the order
the feed jobs rely on (per-partition stream time). The connector package
(``spark-sql-kafka``) must be on the session's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONNECTOR_HINT = "the Kafka connector is not on the classpath; add the spark-sql-kafka package to the session"


def _as_log(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
    )


def read_kafka_log(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
                   streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Read one topic, or every topic matching ``pattern``, from its earliest
    offset (or ``starting_offsets``) as a keyed log."""
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "startingOffsets", starting_offsets)
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", pattern)
    try:
        return _as_log(reader.load())
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("not find" in str(exc).lower() or "data source" in str(exc).lower()):
            raise RuntimeError(CONNECTOR_HINT) from exc
        raise


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str, key_col: str = "key",
                value_col: str = "value"):
    """Append a stream's ``key``/``value`` text to a topic. The Kafka sink is
    at-least-once; use the file outputs of :mod:`rivulet.streaming.sinks`
    where a replay must not duplicate records."""
    out = df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
    return (
        out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint).start()
    )
