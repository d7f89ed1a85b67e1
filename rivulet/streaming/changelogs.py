"""Streams that emit a key's state after every record, and current favourites.

Update mode gives one row per key and trigger. These jobs give one row per
record, in log order: each micro-batch runs the batch form's ordered scan from
the state that the last one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import bank as B
from rivulet.operators import votes as V
from rivulet.operators import words as W
from rivulet.operators.scan import carried_on
from rivulet.streaming.carried import Before, CarriedState
from rivulet.streaming.runs import run, source


def word_changelog_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                          max_files: int | None = None) -> DataFrame:
    """``seq, pos, word, n``: each word's running count after every occurrence."""
    out = CarriedState(f"{work}/out", ["trail"], keyed={"counts": (["word"], "word STRING, n BIGINT")})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        words, counts = W.explode_words(lines), before("counts")
        return {"trail": W.word_count_changelog(words, carried=counts),
                "counts": carried_on(words, ["word"], ["seq", "pos"], W.word_state(), counts)}

    run(source(spark, root, "text_lines", max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out.read(spark, "trail", "seq BIGINT, pos INT, word STRING, n BIGINT")


def balance_changelog_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                             max_files: int | None = None) -> DataFrame:
    """``seq, key, count, balance, time`` after every counted deposit."""
    out = CarriedState(f"{work}/out", ["trail"], keyed={
        "accounts": (["key"], "key STRING, count BIGINT, balance BIGINT, latest TIMESTAMP")})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        counted, accounts = B.counted_deposits(lines), before("accounts")
        return {"trail": B.balance_changelog(counted, carried=accounts),
                "accounts": carried_on(counted, ["key"], ["seq"], B.balance_state(), accounts)}

    run(source(spark, root, "bank_transactions", max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out.read(spark, "trail", "seq BIGINT, key STRING, count BIGINT, balance BIGINT, time STRING")


def colour_changelog_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                            max_files: int | None = None) -> DataFrame:
    """``seq, step, colour, n``: every change of the per-colour counts.

    Two scans in a row: one by user finds what each vote takes and adds, one
    by colour sums it. Both start from carried state."""
    out = CarriedState(f"{work}/out", ["trail"], keyed={
        "voters": (["user"], "user STRING, previous STRING"), "colours": (["colour"], "colour STRING, n BIGINT")})

    def step(lines: DataFrame, before: Before) -> dict[str, DataFrame]:
        votes = V.parse_votes(lines).select("seq", "user", "colour")
        steps = V.colour_steps(votes, carried=before("voters"))
        return {"trail": V.counts_after(steps, carried=before("colours")),
                "voters": carried_on(votes, ["user"], ["seq"], V.voter_state(), before("voters")),
                "colours": carried_on(steps, ["colour"], ["seq", "step"], V.colour_state(), before("colours"))}

    run(source(spark, root, "colour_votes", max_files).writeStream.foreachBatch(out.writer(step)), f"{work}/ck", trigger)
    return out.read(spark, "trail", "seq BIGINT, step INT, colour STRING, n BIGINT")


def stage_votes(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                max_files: int | None = None) -> str:
    """Write valid votes re-keyed by user (``user, colour, seq``) to the
    intermediate table ``work/staged``; returns its path."""
    votes = V.parse_votes(source(spark, root, "colour_votes", max_files)).select("user", "colour", "seq")
    run(votes.writeStream.format("parquet").option("path", f"{work}/staged"), f"{work}/ck_stage", trigger)
    return f"{work}/staged"


def read_staged_as_table(spark: SparkSession, staged: str) -> DataFrame:
    """The intermediate votes read back as a changelog: latest vote per user."""
    return V.current_favourites(spark.read.schema("user STRING, colour STRING, seq BIGINT").parquet(staged))


class FavouriteCounts:
    """Users per current favourite colour, as readers see them."""

    schema = "colour STRING, n BIGINT"

    def __init__(self, path: str):
        self.carried = CarriedState(path, [], keyed={"counts": (["colour"], self.schema), "voters": (["user"], "user STRING, colour STRING, seq BIGINT")})

    def latest(self, spark: SparkSession) -> DataFrame:
        return self.carried.state(spark, "counts")

    def updates(self, spark: SparkSession) -> DataFrame:
        """Every new count with the ``batch_id`` that made it."""
        return self.carried.batches.read(spark, "counts", self.schema)


def favourite_colour_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                            max_files: int | None = None) -> FavouriteCounts:
    """Users per current favourite colour, kept current.

    Valid votes pass through an intermediate table. Each micro-batch compares
    its users' latest votes with those before it: the old colour loses one and
    the new one gains one. Colours that a vote named stay listed with 0.
    """
    staged = stage_votes(spark, root, work, trigger, max_files)
    out = FavouriteCounts(f"{work}/counts")

    def step(votes: DataFrame, before: Before) -> dict[str, DataFrame]:
        old = before("voters").select("user", F.col("colour").alias("old"), F.col("seq").alias("old_seq"))
        latest = V.current_favourites(votes).join(old, "user", "left").where("old_seq is null or seq > old_seq")
        change = F.explode(F.array(F.struct(F.col("colour"), F.lit(1).alias("d")), F.struct(F.col("old").alias("colour"), F.lit(-1).alias("d"))))
        changes = latest.select(change.alias("c")).select("c.*").where("colour is not null")
        named = votes.select("colour", F.lit(0).alias("d")).distinct()
        sums = changes.union(named).groupBy("colour").agg(F.sum("d").alias("d"))
        counts = sums.join(before("counts"), "colour", "left").select("colour", (F.coalesce("n", F.lit(0)) + F.col("d")).cast("long").alias("n"))
        return {"counts": counts, "voters": latest.select("user", "colour", "seq")}

    votes = spark.readStream.schema("user STRING, colour STRING, seq BIGINT").parquet(staged)
    run(votes.writeStream.foreachBatch(out.carried.writer(step)), f"{work}/ck_counts", trigger)
    return out
