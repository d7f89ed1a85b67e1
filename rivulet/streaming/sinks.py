"""Replay-safe, all-or-nothing outputs for micro-batches."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


class BatchTables:
    """Several output tables written together, one micro-batch at a time.

    Layout under ``root``: ``<table>/batch_id=<n>/attempt=<id>/`` for data and
    one empty marker ``_commits/<n>.<id>`` per committed batch. The marker is
    created under a temporary name and renamed into place after every table
    of the batch is written, so it appears all at once or not at all.
    Checking and listing commits are file-system calls, not Spark jobs.
    """

    def __init__(self, root: str, tables: list[str]):
        self.root = root.rstrip("/")
        self.tables = list(tables)

    def _commit_dir(self) -> str:
        return f"{self.root}/{COMMITS}"

    def commits(self, spark: SparkSession) -> dict[int, str]:
        """Committed batch ids and the attempt each one committed."""
        fs, hpath = _fs(spark, self._commit_dir())
        if not fs.exists(hpath):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(".") or "." not in name:
                continue
            batch, attempt = name.split(".", 1)
            if batch.isdigit():
                found[int(batch)] = min(attempt, found.get(int(batch), attempt))
        return found

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        fs, _ = _fs(spark, self._commit_dir())
        jvm = spark.sparkContext._jvm
        matches = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self._commit_dir()}/{int(batch_id)}.*"))
        return matches is not None and len(matches) > 0

    def _commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        fs, _ = _fs(spark, self._commit_dir())
        jvm = spark.sparkContext._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self._commit_dir()}/.{int(batch_id)}.{attempt}.tmp")
        fs.create(tmp, False).close()
        if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{self._commit_dir()}/{int(batch_id)}.{attempt}")):
            raise RuntimeError(f"could not commit batch {batch_id} under {self.root}")

    def write(self, batch_id: int, frames: dict[str, DataFrame]) -> bool:
        """Write every table of one batch, then commit it. Returns False when
        the batch id was already committed and nothing was written."""
        spark = next(iter(frames.values())).sparkSession
        if self.committed(spark, batch_id):
            log.info("batch %s already committed under %s; skipped", batch_id, self.root)
            for df in frames.values():
                run_without_output(df)
            return False
        unknown = set(frames) - set(self.tables)
        if unknown:
            raise ValueError(f"unknown output tables {sorted(unknown)}")
        attempt = uuid.uuid4().hex
        for name, df in frames.items():
            df.write.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        self._commit(spark, batch_id, attempt)
        return True

    def read_last(self, spark: SparkSession, table: str, schema: str, before_batch: int) -> DataFrame:
        """Rows that the last batch committed before ``before_batch`` wrote to
        ``table``, which may be none."""
        last = max((b for b in self.commits(spark) if b < before_batch), default=-1)
        return self.read(spark, table, schema, before_batch=last + 1, after_batch=last - 1).drop("batch_id")

    def read(self, spark: SparkSession, table: str, schema: str | None = None,
             before_batch: int | None = None, after_batch: int | None = None) -> DataFrame:
        """Committed rows of ``table`` with their ``batch_id``; one attempt per
        batch. ``before_batch`` and ``after_batch`` limit the view to the
        batches strictly between them."""
        data_path = f"{self.root}/{table}"
        chosen = {
            b: a for b, a in self.commits(spark).items()
            if (before_batch is None or b < before_batch) and (after_batch is None or b > after_batch)
        }
        if not chosen or not _exists(spark, data_path):
            if schema is None:
                raise FileNotFoundError(data_path)
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        paths = [f"{data_path}/batch_id={b}/attempt={a}" for b, a in sorted(chosen.items())]
        reader = spark.read.option("basePath", data_path)
        if schema is not None:
            reader = reader.schema(f"{schema}, batch_id BIGINT, attempt STRING")
        try:
            data = reader.parquet(*paths)
        except AnalysisException:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        return data.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")


class KeyedHistory:
    """Latest row per key over the batches of one table of a
    :class:`BatchTables`, with periodic snapshots.

    Every ``snapshot_every`` batches the latest view is written once as a
    snapshot (its own committed table under ``_snapshots``); a read starts
    from the newest snapshot before the point asked for and adds only the
    batches after it, so reading cost does not grow with the stream's age.
    """

    def __init__(self, batches: BatchTables, table: str, keys: list[str], schema: str, snapshot_every: int = 20):
        self.batches = batches
        self.table = table
        self.keys = list(keys)
        self.schema = schema
        self.every = snapshot_every
        self.snapshots = BatchTables(f"{batches.root}/_snapshots/{table}", ["rows"])

    def _latest_of(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        return (
            rows.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*others, "batch_id"), F.col("batch_id")).alias("_l"))
            .select(*self.keys, *[F.col(f"_l.{c}").alias(c) for c in [*others, "batch_id"]])
        )

    def latest(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """One row per key from the latest committed batch (before
        ``before_batch``), with that ``batch_id``."""
        taken = [b for b in self.snapshots.commits(spark) if before_batch is None or b < before_batch]
        if not taken:
            return self._latest_of(self.batches.read(spark, self.table, self.schema, before_batch))
        base_id = max(taken)
        base = self.snapshots.read(spark, "rows", f"{self.schema}, source_batch BIGINT", base_id + 1, base_id - 1)
        base = base.drop("batch_id").withColumnRenamed("source_batch", "batch_id")
        recent = self.batches.read(spark, self.table, self.schema, before_batch, after_batch=base_id)
        return self._latest_of(base.unionByName(recent))

    def after_write(self, spark: SparkSession, batch_id: int) -> None:
        """Take a snapshot when ``batch_id`` closes a period."""
        if self.every and (batch_id + 1) % self.every == 0 and batch_id not in self.snapshots.commits(spark):
            view = self.latest(spark, before_batch=batch_id + 1).withColumnRenamed("batch_id", "source_batch")
            self.snapshots.write(batch_id, {"rows": view})


class UpsertTable:
    """A keyed output: each batch writes the new rows of changed keys and
    readers see the latest committed row per key."""

    def __init__(self, root: str, keys: list[str], schema: str, snapshot_every: int = 20):
        self.batches = BatchTables(root, ["rows"])
        self.history = KeyedHistory(self.batches, "rows", keys, schema, snapshot_every)
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        written = self.batches.write(batch_id, {"rows": df})
        self.history.after_write(df.sparkSession, batch_id)
        return written

    def updates(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Every committed row with its ``batch_id``."""
        return self.batches.read(spark, "rows", self.schema, before_batch)

    def latest(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """One row per key: the row of the latest committed batch."""
        return self.history.latest(spark, before_batch).drop("batch_id")


def run_without_output(df: DataFrame) -> None:
    """Execute a micro-batch's plan without writing anything, so that the
    stateful operators of a replayed batch still commit their state."""
    df.write.format("noop").mode("overwrite").save()


def log_lines(lines: DataFrame, line_col: str = "log_line", logger_name: str = "rivulet.records") -> None:
    """Log one line per row from the executors that hold the rows; nothing
    is collected to the driver."""

    def emit(rows):
        logger = logging.getLogger(logger_name)
        for row in rows:
            logger.info(row[line_col])

    lines.select(line_col).foreachPartition(emit)
