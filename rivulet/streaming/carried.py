"""State that a micro-batch leaves for the next one, committed with its outputs.

A job that depends on a log's order is an ordered scan. On a stream each
micro-batch runs that scan over its own rows, with the range splits of the
batch form, and starts from the values at which the last one ended. These are
tables like the outputs, so a batch's results and its state appear together
or not at all, and no task has to hold all rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.sinks import BatchTables, KeyedHistory, run_without_output

NEVER = 1 << 62


class Before:
    """What a micro-batch starts from: ``before(name)`` reads a state."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read, self.held = read, []

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)

    def hold(self, df: DataFrame) -> DataFrame:
        """``df`` computed once for all tables that the batch writes."""
        self.held.append(df.persist())
        return df

    def release(self) -> None:
        for df in self.held:
            df.unpersist()


class CarriedState:
    """Outputs and state of one job under ``root``.

    ``outputs`` are appended to. ``keyed`` state (name: keys and schema) has one
    row per key, of which a batch writes those that changed. ``whole`` state
    (name: schema) is small and is written anew by every batch.
    """

    def __init__(self, root: str, outputs: list[str], keyed: dict[str, tuple[list[str], str]] | None = None,
                 whole: dict[str, str] | None = None):
        self.whole = whole or {}
        self.batches = BatchTables(root, [*outputs, *(keyed or {}), *self.whole])
        self.histories = {name: KeyedHistory(self.batches, name, keys, schema) for name, (keys, schema) in (keyed or {}).items()}

    def state(self, spark: SparkSession, name: str, before_batch: int = NEVER) -> DataFrame:
        """The state that the last batch (before ``before_batch``) left."""
        if name in self.whole:
            return self.batches.read_last(spark, name, self.whole[name], before_batch)
        return self.histories[name].latest(spark, before_batch).drop("batch_id")

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        return self.batches.read(spark, table, schema).drop("batch_id")

    def writer(self, work: Callable[[DataFrame, Before], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function: ``work(batch, before)`` returns the rows of
        each table, where ``before(name)`` reads a state. A batch that was
        committed already is passed over."""

        def step(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            if self.batches.committed(spark, batch_id):
                run_without_output(batch)
                return
            before = Before(lambda name: self.state(spark, name, batch_id))
            try:
                self.batches.write(batch_id, work(before.hold(batch), before))
                for history in self.histories.values():
                    history.after_write(spark, batch_id)
            finally:
                before.release()

        return step
