"""Purchases with the profile in force when they were made, from two logs that
arrive on their own.

A purchase can be joined once the profile log has passed its time: no older
profile can come any more. Until then it waits. Profile versions are kept as
long as a purchase from before them may come: of those that all purchases to
come are later than, only the last one of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join, usable_facts
from rivulet.streaming.carried import Before, CarriedState
from rivulet.streaming.runs import run, source

ROW = "key STRING, value STRING, seq BIGINT, ts TIMESTAMP"
COLUMNS = ["key", "value", "seq", "ts"]
PROFILES, PURCHASES = 0, 1


class EnrichedPurchases:
    """The outputs ``all`` and ``hits`` as readers see them."""

    def __init__(self, path: str):
        self.carried = CarriedState(path, ["all", "hits"], keyed={"settled": (["key"], ROW), "upto": (["log"], "log INT, ts TIMESTAMP")},
                                    whole={"waiting": ROW, "recent": ROW})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """``seq, key, purchase, profile, joined``. Purchases that still wait come
        with the profile known so far, as at the end of both logs."""
        done = self.carried.read(spark, table, "seq BIGINT, key STRING, purchase STRING, profile STRING, joined STRING")
        versions = self.carried.state(spark, "settled").select(*COLUMNS).unionByName(self.carried.state(spark, "recent").select(*COLUMNS))
        waiting = asof_join(self.carried.state(spark, "waiting"), versions, "left" if table == "all" else "inner")
        return done.unionByName(waiting.select(*done.columns))


def enrich_purchases_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                            max_files: int | None = None) -> EnrichedPurchases:
    """Join each purchase to the profile in force when it was made. The hits-only
    and the keep-all output are written together per micro-batch."""
    out = EnrichedPurchases(f"{work}/out")

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        upto = before.hold(before("upto").select("log", "ts").unionByName(batch.select("log", "ts")).groupBy("log").agg(F.max("ts").alias("ts")))
        reached = {row["log"]: row["ts"] for row in upto.collect()}  # two rows
        passed, asked = reached.get(PROFILES), reached.get(PURCHASES)
        new = batch.where((F.col("log") == PROFILES) & F.col("key").isNotNull()).select(*COLUMNS).unionByName(before("recent").select(*COLUMNS))
        purchases = usable_facts(batch.where(F.col("log") == PURCHASES)).select(*COLUMNS).unionByName(before("waiting").select(*COLUMNS))
        due = F.col("ts") < F.lit(passed) if passed else F.lit(False)
        joined = before.hold(asof_join(purchases.where(due), new.unionByName(before("settled").select(*COLUMNS))))
        # Purchases to come, and those that wait, are from this time or later.
        old = F.col("ts") <= F.lit(min(passed, asked)) if passed and asked else F.lit(False)
        latest = new.where(old).groupBy("key").agg(F.max_by(F.struct("value", "seq", "ts"), F.struct("ts", "seq")).alias("v"))
        return {"all": joined, "hits": joined.where("profile is not null"), "waiting": purchases.where(~due), "upto": upto,
                "recent": new.where(~old), "settled": latest.select("key", "v.*")}

    logs = [source(spark, root, name, max_files).select(*COLUMNS, F.lit(log).alias("log"))
            for log, name in [(PROFILES, "profile_updates"), (PURCHASES, "purchases")]]
    run(logs[0].unionByName(logs[1]).writeStream.foreachBatch(out.carried.writer(step)), f"{work}/ck", trigger)
    return out
