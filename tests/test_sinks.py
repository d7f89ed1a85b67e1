"""Batch outputs: commits, replays, uncommitted attempts and snapshots."""

from pyspark.sql import functions as F

from rivulet.session import new_run_dir
from rivulet.streaming.sinks import BatchTables, UpsertTable


def test_uncommitted_attempts_are_invisible_and_replays_skip(spark):
    root = new_run_dir(spark, "batches")
    out = BatchTables(root, ["a"])
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    assert out.write(0, {"a": df})
    df.write.parquet(f"{root}/a/batch_id=1/attempt=unfinished")  # a crashed writer's files
    assert out.read(spark, "a", "x INT").count() == 2
    assert not out.write(0, {"a": df})  # a replayed batch id writes nothing
    assert sorted(out.commits(spark)) == [0]


def test_snapshots_give_the_same_latest_rows(spark):
    plain = UpsertTable(new_run_dir(spark, "plain"), ["k"], "k STRING, v BIGINT", snapshot_every=0)
    snapped = UpsertTable(new_run_dir(spark, "snapped"), ["k"], "k STRING, v BIGINT", snapshot_every=2)
    for batch_id in range(7):
        rows = [(f"k{i}", batch_id * 10 + i) for i in range(batch_id % 3, 5, 2)]
        df = spark.createDataFrame(rows, "k STRING, v BIGINT")
        plain.write_batch(df, batch_id)
        snapped.write_batch(df, batch_id)
    assert sorted(snapped.history.snapshots.commits(spark)) == [1, 3, 5]
    for before in (None, 2, 4, 6):
        a = sorted(map(tuple, plain.latest(spark, before).collect()))
        b = sorted(map(tuple, snapped.latest(spark, before).collect()))
        assert a == b, before
    assert snapped.updates(spark).where(F.col("batch_id") == 6).count() > 0
