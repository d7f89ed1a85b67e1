"""Enriching facts (purchases) with a keyed table (user profiles).

Two forms:

* :func:`lookup_join` against the table as it stands (its latest values),
  an equi-join that adaptive execution turns into a broadcast when the table
  side measures small at run time and otherwise runs as a sort-merge join
  with skewed keys split;
* :func:`asof_join` against the version in force when each fact arrived,
  computed as one ordered scan over both logs together so that no pairs are
  formed and a hot key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running


def joined_text(fact: Column, info: Column) -> Column:
    """``Purchase=<fact>,UserInfo=[<info>]``, or ``...,UserInfo=null`` on a miss."""
    return F.when(
        info.isNull(), F.concat(F.lit("Purchase="), fact, F.lit(",UserInfo=null"))
    ).otherwise(F.concat(F.lit("Purchase="), fact, F.lit(",UserInfo=["), info, F.lit("]")))


def usable_facts(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def lookup_join(facts: DataFrame, table: DataFrame, how: str = "inner", broadcast: bool = False) -> DataFrame:
    """``seq, key, purchase, profile, joined`` against the live table
    (``key, value``). ``broadcast`` ships the table to every task; pass it
    only for a table whose size has been checked."""
    dim = table.select(F.col("key").alias("_k"), F.col("value").alias("profile"))
    if broadcast:
        dim = F.broadcast(dim)
    joined = usable_facts(facts).join(dim, F.col("key") == F.col("_k"), how)
    return joined.select(
        "seq", "key", F.col("value").alias("purchase"), "profile", joined_text(F.col("value"), F.col("profile")).alias("joined")
    )


def with_version_in_force(facts: DataFrame, changelog: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """``seq, key, ts, purchase, profile``: each fact with the changelog row with its key and the greatest
    ``(ts, seq)`` not after the fact's ``ts``; a changelog row wins a tie in
    ``ts``. A null value there (a delete) or no row is a miss.

    Both logs are unioned and scanned in ``(ts, side, seq)`` order per key,
    carrying the last changelog row forward. The changelog value is wrapped
    in a struct so that a delete is carried as a delete rather than skipped.
    """
    t_us = F.unix_micros(F.col("ts"))
    table_rows = changelog.where(F.col("key").isNotNull()).select(
        "key", t_us.alias("t"), F.lit(0).alias("side"), "seq",
        F.struct(F.col("value").alias("v")).alias("version"), F.lit(None).cast("string").alias("purchase"),
    )
    fact_rows = usable_facts(facts).select(
        "key", t_us.alias("t"), F.lit(1).alias("side"), "seq",
        F.lit(None).cast("struct<v:string>").alias("version"), F.col("value").alias("purchase"),
    )
    both = table_rows.unionByName(fact_rows)
    scanned = running(both, ["key"], ["t", "side", "seq"], [Running("in_force", "last", F.col("version"))], splits=splits)
    return scanned.where(F.col("side") == 1).select(
        "seq", "key", F.timestamp_micros("t").alias("ts"), "purchase", F.col("in_force.v").alias("profile"))


def asof_join(facts: DataFrame, changelog: DataFrame, how: str = "left", splits: list[float] | None = None) -> DataFrame:
    """Facts joined to the version of :func:`with_version_in_force`; misses
    are kept (``how="left"``) or dropped."""
    out = with_version_in_force(facts, changelog, splits).drop("ts")
    if how == "inner":
        out = out.where(F.col("profile").isNotNull())
    return out.withColumn("joined", joined_text(F.col("purchase"), F.col("profile")))

