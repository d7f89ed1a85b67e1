"""Bank deposits carried as schemaless JSON: balances and their changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.jsonfmt import read_dynamic
from rivulet.functions.timefmt import instant_text, parse_instant_ms
from rivulet.operators.scan import Running, running

SEND_IDENTITY = ["producer_id", "partition", "producer_seq"]


def decode_deposits(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``name``, ``amount`` (long), ``time`` (text) and ``malformed``."""
    return read_dynamic(df, F.col(value_col), ["name", "time"], ["amount"]).select(*df.columns, "malformed", "name", "amount", "time")


def with_deposit_verdict(df: DataFrame) -> DataFrame:
    """Decode and add ``event_time`` (millisecond timestamp) and ``counted``:
    a non-null key, a JSON object with an amount and an ISO-8601 UTC time."""
    decoded = decode_deposits(df).withColumn("event_time", parse_instant_ms(F.col("time")))
    counted = (
        F.col("key").isNotNull() & ~F.col("malformed") & F.col("amount").isNotNull() & F.col("event_time").isNotNull()
    )
    return decoded.withColumn("counted", counted)


def counted_deposits(df: DataFrame) -> DataFrame:
    return with_deposit_verdict(df).where(F.col("counted"))


def first_delivery(df: DataFrame, identity: list[str] = SEND_IDENTITY, order: str = "seq") -> DataFrame:
    """Keep, for each identity, only its row with the lowest ``order``.

    ``min_by`` over the whole row aggregates partially in each task, so many
    copies of one send collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in identity]
    return (
        df.groupBy(*identity)
        .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
        .select(*identity, "_first.*")
        .select(*df.columns)
    )


def balances(counted: DataFrame) -> DataFrame:
    """``key, count, balance, time`` per record key."""
    return counted.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        instant_text(F.max("event_time")).alias("time"),
    )


def time_regressions(counted: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Deposits whose time is before the latest time of their account's
    earlier deposits, and by how much."""
    seen = running(counted, ["key"], ["seq"], [Running("latest_time", "max", F.col("event_time"))], inclusive=False, splits=splits)
    behind = (F.unix_micros("latest_time") - F.unix_micros("event_time")) / 1000
    return seen.where(F.col("event_time") < F.col("latest_time")).select(
        "seq", "key", F.col("event_time").alias("time"), "latest_time", behind.cast("long").alias("behind_ms"))


def balance_state() -> list[Running]:
    """What makes up an account's state after some deposits."""
    return [
        Running("count", "count", F.lit(1)),
        Running("balance", "sum", F.col("amount").cast("long")),
        Running("latest", "max", F.col("event_time")),
    ]


def balance_changelog(counted: DataFrame, splits: list[float] | None = None, carried: DataFrame | None = None) -> DataFrame:
    """The balance state after each counted deposit, in ``seq`` order per key,
    from the state ``carried`` on."""
    out = running(counted, ["key"], ["seq"], balance_state(), splits=splits, carried=carried)
    return out.select("seq", "key", F.col("count").cast("long"), F.col("balance").cast("long"),
                      instant_text(F.col("latest")).alias("time"))


def daily_closing(counted: DataFrame) -> DataFrame:
    """``key, day, count, balance`` at the end of each UTC day a key had a
    counted deposit (by arrival time ``ts``).

    The per-day totals are aggregated first; the running sum then runs over
    at most one row per key and day.
    """
    per_day = counted.groupBy("key", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("amount").cast("long")).alias("b")
    )
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "key", "day", F.sum("c").over(w).cast("long").alias("count"), F.sum("b").over(w).cast("long").alias("balance")
    )
