"""Restartable streaming jobs over keyed logs.

Every job takes the folder holding the source logs and a work folder for its
checkpoints and outputs, runs until the available input is consumed (or one
micro-batch with ``trigger="once"``), and returns what a reader of its main
output sees. Calling a job again with the same work folder resumes from the
checkpoint: committed input is not read again and committed output is not
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import instant_text, parse_instant_ms, ts_to_millis
from rivulet.operators import bank as B
from rivulet.operators import retail as R
from rivulet.operators import words as W
from rivulet.operators.dedup import drop_repeats_within
from rivulet.operators.joins import lookup_join, usable_facts
from rivulet.operators.purchases import amount_of
from rivulet.operators.transactions import DECISIONS, TXN
from rivulet.session import use_utc
from rivulet.sources import feeds as FD
from rivulet.sources.changelog import latest_per_key
from rivulet.sources.tables import FEED, SCHEMAS, stream_log, table_location
from rivulet.streaming.carried import Before, CarriedState
from rivulet.streaming.runs import run, source
from rivulet.streaming.sinks import BatchTables, UpsertTable, log_lines, run_without_output

LEDGER_TOPICS = ["ledger-main", "ledger-audit"]
# Output for committed data rows whose topic names no ledger (kept with their topic).
UNROUTED = "unrouted"


def _stream_time(decoded: DataFrame, fallback_col: str = "ts") -> DataFrame:
    """Event time on a stream: the strict ISO instant, or for a time at or
    before the epoch the record's ingest time. (The batch jobs use the
    partition's running maximum instead, which a stream cannot know before
    its watermark stage.)"""
    valid = parse_instant_ms(F.col("CreatedTime"))
    return decoded.withColumn(
        "event_time", F.when(ts_to_millis(valid) > 0, valid).when(valid.isNotNull(), F.col(fallback_col))
    ).where(F.col("event_time").isNotNull())


# -- sources and sinks --------------------------------------------------------

def copy_log(spark: SparkSession, root: str, work: str, name: str = "text_lines", trigger: str = "availableNow",
             max_files: int | None = None) -> DataFrame:
    """Read a log as a stream with its declared schema from the earliest row
    and append every row, unchanged, to ``work/out``."""
    src = source(spark, root, name, max_files)
    run(src.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ck", trigger)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{work}/out")


def read_feeds(spark: SparkSession, root: str, work: str, pattern: str = "*_feed") -> DataFrame:
    """Every log whose name matches ``pattern`` as one stream, tagged with
    ``topic``; logs added later under a matching name are read too."""
    use_utc(spark)
    src = spark.readStream.schema(FEED).parquet(table_location(root, pattern))
    tagged = src.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.parquet", 1).alias("topic"),
        "seq", "ts", "partition", "line",
    )
    run(tagged.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ck")
    return spark.read.schema(f"topic STRING, {FEED}").parquet(f"{work}/out")


def append_decoded_invoices(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                            max_files: int | None = None) -> DataFrame:
    """Decode invoice feed lines and append them to ``work/out`` exactly once
    (the file sink's log and the checkpoint make restarts safe); undecodable
    lines go to ``work/rejects``."""
    fields = FD.FEED_FIELDS["invoice_feed"]
    decoded = FD.decode_feed(FD.split_keyed_lines(source(spark, root, "invoice_feed", max_files)), fields)
    good = decoded.where(F.col("decoded")).select("seq", "key", *fields)
    bad = decoded.where(~F.col("decoded")).select("seq", "partition", "line")
    run(bad.writeStream.format("parquet").option("path", f"{work}/rejects"), f"{work}/ck_rejects", trigger)
    run(good.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ck", trigger)
    return spark.read.parquet(f"{work}/out")


def invoice_line_log(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """Format one log line per decoded invoice record and append the lines to
    the log ``work/log`` (and to the executors' loggers).

    A tap counts the lines and rejects of each micro-batch as they pass; these
    counts are appended to ``work/batches``: ``batch_id, lines, rejects``.
    """
    fields = FD.FEED_FIELDS["invoice_feed"]
    decoded = FD.decode_feed(FD.split_keyed_lines(source(spark, root, "invoice_feed", max_files)), fields)
    tapped = decoded.observe("passed", F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("decoded")).alias("rejects"))
    lines = tapped.where(F.col("decoded")).select(
        "seq",
        F.format_string(
            "store=%s invoice=%s created=%s total=%s",
            F.col("key"), F.col("InvoiceNumber"), F.col("CreatedTime"), F.col("TotalAmount"),
        ).alias("log_line"),
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log_lines(batch)
        batch.write.mode("append").parquet(f"{work}/log/batch_id={batch_id}")
        batch.unpersist()

    query = run(lines.writeStream.foreachBatch(emit), f"{work}/ck")
    passed = [(p.batchId, p.observedMetrics["passed"]) for p in query.recentProgress if "passed" in p.observedMetrics]
    spark.createDataFrame([(i, row["lines"], row["rejects"]) for i, row in passed], "batch_id BIGINT, lines BIGINT, rejects BIGINT").write.mode(
        "append").parquet(f"{work}/batches")
    return spark.read.parquet(f"{work}/log").dropDuplicates(["seq"]).select("seq", "log_line")


def store_totals_upsert(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                        max_files: int | None = None) -> DataFrame:
    """Running invoice count and total per store, upserted per micro-batch."""
    table = UpsertTable(f"{work}/out", ["store"], "store STRING, invoices BIGINT, total DOUBLE")
    totals = R.running_store_totals(source(spark, root, "pos_invoices", max_files))
    run(totals.writeStream.outputMode("update").foreachBatch(table.write_batch), f"{work}/ck", trigger)
    return table.latest(spark)


def publish_transactions(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                         max_files: int | None = None) -> DataFrame:
    """Publish committed transactions of ``txn_log`` to one output per ledger.

    Each micro-batch resolves the transactions whose marker has arrived (the
    first COMMIT or ABORT in ``seq`` order decides), writes committed data
    rows to their ledger, carries undecided rows forward as pending, and
    commits all of it at once; readers see a transaction in both ledgers or
    in neither.
    """
    out = BatchTables(f"{work}/out", [*LEDGER_TOPICS, UNROUTED, "pending", "markers"])
    data_schema = SCHEMAS["txn_log"]
    marker_schema = "producer_id BIGINT, txn_id BIGINT, seq BIGINT, marker STRING"

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if out.committed(s, batch_id):
            run_without_output(batch)
            return
        batch = batch.persist()
        pending = out.read_last(s, "pending", data_schema, before_batch=batch_id)
        new_markers = batch.where(F.col("marker").isin(DECISIONS)).select("producer_id", "txn_id", "seq", "marker")
        markers = out.read(s, "markers", marker_schema, before_batch=batch_id).drop("batch_id").unionByName(new_markers)
        decided = markers.groupBy(*TXN).agg(F.min_by("marker", "seq").alias("decision"))
        data = pending.unionByName(batch.where(F.col("marker").isNull()).select(*pending.columns))
        data = data.persist()
        done = data.join(decided, TXN, "inner")
        committed = done.where(F.col("decision") == "COMMIT").select(*pending.columns)
        frames = {topic: committed.where(F.col("topic") == topic) for topic in LEDGER_TOPICS}
        frames[UNROUTED] = committed.where(~F.coalesce(F.col("topic").isin(LEDGER_TOPICS), F.lit(False)))
        frames["pending"] = data.join(decided, TXN, "left_anti")
        frames["markers"] = new_markers
        out.write(batch_id, frames)
        data.unpersist()
        batch.unpersist()

    run(source(spark, root, "txn_log", max_files).writeStream.foreachBatch(publish), f"{work}/ck", trigger)
    return committed_ledgers(spark, out)


def committed_ledgers(spark: SparkSession, out: BatchTables) -> DataFrame:
    """``topic, seq, producer_id, txn_id, key, value`` as readers see them."""
    parts = [
        out.read(spark, table, SCHEMAS["txn_log"]).select("topic", "seq", "producer_id", "txn_id", "key", "value")
        for table in [*LEDGER_TOPICS, UNROUTED]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class GlobalTable:
    """A changelog kept as a replicated lookup table.

    :meth:`update` upserts each micro-batch's latest row per key (deletes
    included); :meth:`snapshot` reads the current live rows, re-read on every
    call so that each batch of a fact stream joins against the newest copy.
    """

    schema = "key STRING, value STRING, seq BIGINT"

    def __init__(self, path: str):
        self.table = UpsertTable(path, ["key"], self.schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("key", "value", "seq")
        known = self.table.latest(batch.sparkSession).select("key", "value", "seq").join(changed.select("key").distinct(), "key", "left_semi")
        latest = latest_per_key(changed.unionByName(known), keep_deleted=True)  # files may arrive out of order
        self.table.write_batch(latest.select("key", "value", "seq"), batch_id)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        return self.table.latest(spark).where(F.col("value").isNotNull()).select("key", "value", "seq")


def global_profiles(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                    max_files: int | None = None) -> DataFrame:
    table = GlobalTable(f"{work}/table")
    src = source(spark, root, "profile_updates", max_files).where(F.col("key").isNotNull())
    run(src.writeStream.foreachBatch(table.update), f"{work}/ck", trigger)
    return table.snapshot(spark)


def lookup_join_stream(spark: SparkSession, root: str, work: str, how: str = "left",
                       broadcast_rows: int = 2_000_000, trigger: str = "availableNow",
                       max_files: int | None = None) -> DataFrame:
    """Enrich a purchase stream with the profile table as it stands when each
    micro-batch runs.

    The profile changelog keeps a :class:`GlobalTable` current; every batch of
    purchases re-reads its live rows, counts them and broadcasts them only
    when there are at most ``broadcast_rows``, otherwise it joins through a
    shuffle. Hits and misses go to one output (``how="left"``) or hits only.
    """
    table = GlobalTable(f"{work}/table")
    changes = source(spark, root, "profile_updates", max_files).where(F.col("key").isNotNull())
    run(changes.writeStream.foreachBatch(table.update), f"{work}/ck_table", trigger)
    out = BatchTables(f"{work}/out", ["joined"])

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if out.committed(s, batch_id):
            run_without_output(batch)
            return
        current = table.snapshot(s).persist()
        small = current.count() <= broadcast_rows
        out.write(batch_id, {"joined": lookup_join(batch, current, how, broadcast=small)})
        current.unpersist()

    run(source(spark, root, "purchases", max_files).writeStream.foreachBatch(step), f"{work}/ck", trigger)
    return out.read(spark, "joined").drop("batch_id")


# -- word counts --------------------------------------------------------------

def word_count_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                      max_files: int | None = None, batch_writer=None) -> DataFrame:
    """Count words so far and keep the latest count per word in an upsert
    output. ``batch_writer`` may wrap the output's batch writer."""
    table = UpsertTable(f"{work}/out", ["word"], "word STRING, n BIGINT")
    counts = W.count_words(W.explode_words(source(spark, root, "text_lines", max_files)))
    writer = batch_writer(table.write_batch) if batch_writer else table.write_batch
    run(counts.writeStream.outputMode("update").foreachBatch(writer), f"{work}/ck", trigger)
    return table.latest(spark)


# -- bank ---------------------------------------------------------------------

CONTRIBUTION = "producer_id BIGINT, partition INT, producer_seq BIGINT, key STRING, sign INT, amount BIGINT, ms BIGINT"


def _decoded_deposits(spark: SparkSession, root: str, work: str, trigger: str, max_files: int | None) -> DataFrame:
    """A stream of all deposits, decoded once into the log ``work/deposits``, which
    the rejects, the balances and a batch that is run again read: ``deposit`` is
    what a row adds to an account, ``rejected`` the whole row if it adds nothing."""
    rows = B.with_deposit_verdict(source(spark, root, "bank_transactions", max_files))
    deposit = F.struct("key", F.col("amount").cast("long").alias("amount"), ts_to_millis(F.col("event_time")).alias("ms"))
    decoded = rows.select("seq", *B.SEND_IDENTITY, F.when(F.col("counted"), deposit).alias("deposit"),
                          F.when(~F.col("counted"), F.struct(*[c for c in rows.columns if c != "counted"])).alias("rejected"))
    run(decoded.writeStream.format("parquet").option("path", f"{work}/deposits"), f"{work}/ck_deposits", trigger)
    return stream_log(spark, work, "deposits", decoded.schema, max_files, location=f"{work}/deposits")


def _deciding_copies(deposits: DataFrame) -> DataFrame:
    """Keyed state per send: its copy with the lowest ``seq`` so far, which
    decides. Gives ``deposit``, what that adds to an account (null if it was
    rejected), for each send of a micro-batch: ``changed`` if that copy came just
    now, and ``replaced`` if other copies had come before it."""
    now = F.current_timestamp()  # the same for all rows of a micro-batch, also when it is run again
    copies = deposits.select(*B.SEND_IDENTITY, F.struct("seq", now.alias("came"), "deposit").alias("copy"))
    sends = copies.groupBy(*B.SEND_IDENTITY).agg(
        F.min("copy").alias("first"), F.min("copy.came").alias("since"), F.max("copy.came").alias("until"))
    changed = F.col("first.came") == now
    # Packed as ``send``, because Spark can't cache a micro-batch that is sorted by its own columns.
    return sends.select(F.struct(*B.SEND_IDENTITY).alias("send"), "first.deposit", changed.alias("changed"),
                        (changed & ((F.col("since") != now) | (F.col("until") != now))).alias("replaced"))


def _without_replaced(added: DataFrame, written: DataFrame, replaced: DataFrame) -> DataFrame:
    """``added`` and, taken back, what the ``replaced`` sends had added before.
    A copy that equals the one it replaces changes nothing."""
    deposit = [*B.SEND_IDENTITY, "key", "amount", "ms"]
    counting = written.join(replaced, B.SEND_IDENTITY, "left_semi").groupBy(*deposit).agg(F.sum("sign").alias("n")).where("n > 0")
    both = added.unionByName(counting.select(*deposit, F.lit(-1).alias("sign")))
    return both.groupBy(*deposit).agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")


def _latest_left(every: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, left_ms``: the latest time among contributions not taken back."""
    left = every.join(keys, "key", "left_semi").groupBy("key", "ms").agg(F.sum("sign").alias("n")).where("n > 0")
    return left.groupBy("key").agg(F.max("ms").alias("left_ms"))


def bank_balance_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                        max_files: int | None = None, batch_writer=None) -> DataFrame:
    """Per account: count, balance and latest time, kept current.

    Sends are identified by (producer, partition, producer sequence), and the
    copy with the lowest ``seq`` counts, in whatever order copies and sends
    arrive: a small keyed state per send holds that copy's contribution, and if
    an earlier copy comes later, the old contribution is looked up among those
    written and taken back. Rejected
    rows go to ``work/rejects``. ``batch_writer`` may wrap the per-batch step.
    """
    deposits = _decoded_deposits(spark, root, work, trigger, max_files)
    rejects = deposits.where(F.col("rejected").isNotNull()).select("rejected.*")
    run(rejects.writeStream.format("parquet").option("path", f"{work}/rejects"), f"{work}/ck_rejects", trigger)

    sends = _deciding_copies(deposits)
    out = CarriedState(f"{work}/out", ["contributions"], keyed={"balances": (["key"], "key STRING, count BIGINT, balance BIGINT, ms BIGINT")})

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        changes = batch.where("changed and deposit is not null").select("send.*", "deposit.*", F.lit(1).alias("sign"))
        replaced = batch.where("replaced").select("send.*")
        if not replaced.isEmpty():
            changes = before.hold(_without_replaced(changes, out.read(batch.sparkSession, "contributions", CONTRIBUTION), replaced))
        change = changes.groupBy("key").agg(
            F.sum("sign").alias("c"), F.sum(F.col("sign") * F.col("amount")).alias("b"),
            F.max(F.when(F.col("sign") > 0, F.col("ms"))).alias("t"), F.max(F.when(F.col("sign") < 0, F.col("ms"))).alias("gone"))
        merged = before.hold(change.join(before("balances"), "key", "left").select(
            "key", (F.coalesce("count", F.lit(0)) + F.col("c")).alias("count"), (F.coalesce("balance", F.lit(0)) + F.col("b")).alias("balance"),
            F.greatest("ms", "t").alias("ms"), "gone"))
        doubtful = merged.where("gone >= ms").select("key")
        if not doubtful.isEmpty():  # the latest time may have been taken back
            left = _latest_left(out.read(batch.sparkSession, "contributions", CONTRIBUTION).unionByName(changes), doubtful)
            merged = merged.join(left, "key", "left").withColumn("ms", F.when(F.col("gone") >= F.col("ms"), F.col("left_ms")).otherwise(F.col("ms")))
        return {"balances": merged.select("key", "count", "balance", "ms"), "contributions": changes}

    writer = out.writer(step)
    run(sends.writeStream.outputMode("update").foreachBatch(batch_writer(writer) if batch_writer else writer), f"{work}/ck", trigger)
    return out.state(spark, "balances").where(F.col("count") > 0).select(
        "key", "count", "balance", instant_text(F.timestamp_millis("ms")).alias("time"))


def dedup_sends_stream(spark: SparkSession, root: str, work: str, horizon: str = "1 day", trigger: str = "availableNow",
                       max_files: int | None = None) -> DataFrame:
    """Deposits without redeliveries: ``producer_id, partition, producer_seq, key,
    value``. A send is remembered for ``horizon`` after it arrived, so the state
    doesn't grow with the log; a copy that comes later counts as new."""
    sends = source(spark, root, "bank_transactions", max_files).withWatermark("ts", horizon).dropDuplicatesWithinWatermark(B.SEND_IDENTITY)
    run(sends.select(*B.SEND_IDENTITY, "key", "value").writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ck", trigger)
    return spark.read.parquet(f"{work}/out")


# -- point of sale ------------------------------------------------------------

def route_invoices_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                          max_files: int | None = None) -> BatchTables:
    """Read the invoice stream once and write shipments, loyalty
    notifications and masked item rows together per micro-batch."""
    out = BatchTables(f"{work}/out", ["shipments", "loyalty", "items"])

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        out.write(batch_id, {
            "shipments": R.shipments(batch),
            "loyalty": R.loyalty_notifications(batch),
            "items": R.item_rows(R.mask_pii(batch)),
        })
        batch.unpersist()

    run(source(spark, root, "pos_invoices", max_files).writeStream.foreachBatch(route), f"{work}/ck", trigger)
    return out


# -- feeds --------------------------------------------------------------------

def dedup_lines_stream(spark: SparkSession, root: str, work: str, name: str = "heartbeat_feed",
                       horizon_minutes: int = 10, trigger: str = "availableNow",
                       max_files: int | None = None) -> DataFrame:
    """Drop a feed line when the identical line arrived within the previous
    ``horizon_minutes``.

    Each micro-batch is checked against the lines of the last horizon that
    the previous batch carried forward, and it carries forward, in the same
    commit, the latest arrival of each line within the horizon. What is
    remembered is therefore bounded by the horizon, not by the log.
    """
    horizon = f"{horizon_minutes} minutes"
    out = BatchTables(f"{work}/out", ["kept", "recent"])

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if out.committed(s, batch_id):
            run_without_output(batch)
            return
        recent = out.read_last(s, "recent", FEED, before_batch=batch_id)
        lines = batch.where(~FD.is_blank(F.col("line"))).select(*[c.split(" ")[0] for c in FEED.split(", ")])
        both = recent.withColumn("_old", F.lit(True)).unionByName(lines.withColumn("_old", F.lit(False))).persist()
        kept = drop_repeats_within(both, ["line"], horizon).where(~F.col("_old")).drop("_old")
        newest = both.agg(F.max("ts")).first()[0]
        carried = latest_per_key(
            both.where(F.col("ts") >= F.lit(newest) - F.expr(f"INTERVAL {horizon}")).drop("_old"), key="line"
        ).select("seq", "ts", "partition", "line")
        out.write(batch_id, {"kept": kept, "recent": carried})
        both.unpersist()

    src = source(spark, root, name, max_files)
    run(src.writeStream.foreachBatch(step), f"{work}/ck", trigger)
    return out.read(spark, "kept", FEED).drop("batch_id")


def _decoded_stream(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    fields = FD.FEED_FIELDS[name]
    decoded = FD.decode_feed(FD.split_keyed_lines(source(spark, root, name, max_files)), fields)
    return _stream_time(decoded.where(F.col("decoded")))


def window_updates_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None,
                          retention: str = "24 hours") -> DataFrame:
    """Per trigger, the new count of every 5-minute invoice window that
    changed: ``batch_id, key, window_start, window_end, n``; windows are
    kept open for ``retention`` behind the watermark."""
    counts = (
        _decoded_stream(spark, root, "invoice_feed", max_files)
        .withWatermark("event_time", retention)
        .groupBy("key", F.window("event_time", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )
    out = BatchTables(f"{work}/out", ["updates"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = batch.select(F.format_string("window %s [%s, %s) count %d", "key", F.col("window_start").cast("string"), F.col("window_end").cast("string"), "n")
                             .alias("log_line"))
        log_lines(lines)
        out.write(batch_id, {"updates": batch})
        batch.unpersist()

    run(counts.writeStream.outputMode("update").foreachBatch(write), f"{work}/ck")
    return out.read(spark, "updates", "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT")


def watermark_windows_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None,
                             delay: str = "2 minutes") -> DataFrame:
    """5-minute invoice windows on a stream with a global watermark: rows
    behind it are dropped and each window is emitted once, when it closes."""
    counts = (
        _decoded_stream(spark, root, "invoice_feed", max_files)
        .withWatermark("event_time", delay)
        .groupBy("key", F.window("event_time", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )
    run(counts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/ck")
    return spark.read.parquet(f"{work}/out")


def closed_sessions_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None,
                           gap: str = "5 minutes", delay: str = "5 minutes") -> DataFrame:
    """Click sessions per user, emitted once each closes behind the
    watermark; late clicks that bridge two sessions merge them first."""
    sessions = (
        _decoded_stream(spark, root, "click_feed", max_files)
        .withWatermark("event_time", delay)
        .groupBy("key", F.session_window("event_time", gap).alias("s"))
        .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
             F.count(F.lit(1)).alias("n"))
        .select("key", "session_start", "session_end", "n")
    )
    run(sessions.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/ck")
    return spark.read.parquet(f"{work}/out")


def heartbeat_alerts_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None,
                            delay: str = "0 seconds") -> DataFrame:
    """One verdict per application and closed minute on a stream (append
    mode holds each minute until the watermark passes it); every verdict is
    logged as one alert line."""
    verdicts = (
        _decoded_stream(spark, root, "heartbeat_feed", max_files)
        .withWatermark("event_time", delay)
        .groupBy("key", F.window("event_time", "60 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
                F.when(F.col("n") > 2, "alive").otherwise("failed").alias("status"))
    )

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log_lines(batch.select(F.format_string("app %s minute %s: %s (%d beats)", "key", F.col("window_start").cast("string"), "status", "n")
                               .alias("log_line")))
        BatchTables(f"{work}/out", ["verdicts"]).write(batch_id, {"verdicts": batch})
        batch.unpersist()

    run(verdicts.writeStream.outputMode("append").foreachBatch(alert), f"{work}/ck")
    return BatchTables(f"{work}/out", ["verdicts"]).read(
        spark, "verdicts", "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, status STRING")


def purchase_fold_stream(spark: SparkSession, root: str, work: str, trigger: str = "availableNow",
                         max_files: int | None = None) -> DataFrame:
    """Per user: purchases, amount total and the latest purchase text, as an
    upsert output updated per micro-batch."""
    table = UpsertTable(f"{work}/out", ["key"], "key STRING, n BIGINT, amount DOUBLE, last STRING")
    folded = usable_facts(source(spark, root, "purchases", max_files)).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount_of(F.col("value"))).alias("amount"),
        F.max_by("value", "seq").alias("last"),
    )
    run(folded.writeStream.outputMode("update").foreachBatch(table.write_batch), f"{work}/ck", trigger)
    return table.latest(spark)
