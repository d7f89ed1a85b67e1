"""Raw ``KEY:{json}`` feed lines, as typed into a console producer.

The steps are shared by every feed job:

1. :func:`split_keyed_lines` skips blank lines and cuts at the first ``:``.
2. :func:`decode_feed` decodes the payload as a typed record of that feed.
3. :func:`timed_feed` gives each decoded line its event time. A time at or
   before the epoch falls back to the highest valid time of earlier lines in
   the same source partition, and every line also carries that value as
   ``stream_time``: the partition's stream time just before the line, which
   the late-data rules compare against.
4. :func:`feed_rejects` lists what fell out, with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.jsonfmt import decode_strict
from rivulet.functions.timefmt import parse_instant_ms, ts_to_millis
from rivulet.operators.scan import Running, range_bucket_splits, running
from rivulet.session import work_root

# Fields of each feed's record; "text" fields keep JSON strings or bare
# numbers as text, "double" fields take a number or text holding one.
FEED_FIELDS = {
    "invoice_feed": {"InvoiceNumber": "text", "CreatedTime": "text", "StoreID": "text", "TotalAmount": "double"},
    "click_feed": {"UserID": "text", "CreatedTime": "text", "CurrentLink": "text", "NextLink": "text"},
    "heartbeat_feed": {"AppID": "text", "CreatedTime": "text"},
}


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(r"^\s*$")


def split_keyed_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop blank lines; add ``key`` and ``payload`` (text before and after
    the first ``:``, untrimmed) and ``has_separator``. Lines without a
    separator keep null key and payload so callers can route them to rejects.
    """
    line = F.col(line_col)
    pos = F.instr(line, ":")
    return (
        df.where(~is_blank(line))
        .withColumn("has_separator", pos > 0)
        .withColumn("key", F.when(pos > 0, F.substring_index(line, ":", 1)))
        .withColumn("payload", F.when(pos > 0, line.substr(pos + F.lit(1), F.length(line) + F.lit(1))))
    )


def decode_feed(df: DataFrame, fields: dict[str, str], payload_col: str = "payload") -> DataFrame:
    """Add the record's fields and ``decoded`` (false for lines without a
    separator, bad JSON, unknown fields or wrong types)."""
    payload = F.when(F.col("has_separator"), F.col(payload_col))
    return decode_strict(df, payload, fields, ok_col="decoded")


def timed_feed(
    lines: DataFrame,
    fields: dict[str, str],
    time_field: str = "CreatedTime",
    partition_col: str = "partition",
    splits: list[float] | None = None,
) -> DataFrame:
    """Decoded lines with the event time of :func:`with_event_time`."""
    if splits is None:
        splits = range_bucket_splits(lines, "seq")
    return with_event_time(decode_feed(split_keyed_lines(lines), fields), time_field, partition_col, splits)


def with_event_time(
    decoded: DataFrame,
    time_field: str = "CreatedTime",
    partition_col: str = "partition",
    splits: list[float] | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Those of the ``decoded`` lines that decode, with event time.

    Adds ``valid_time`` (the strict ISO-8601 instant cut to milliseconds, null
    when absent or malformed), ``stream_time`` (highest valid time after the
    epoch among earlier lines of the partition, in ``seq`` order),
    ``event_time`` (``valid_time``, or ``stream_time`` for times at or before
    the epoch), ``fallback`` and ``timed`` (the line has an event time).
    ``carried`` has the ``stream_time`` that each partition had reached before.
    """
    decoded = decoded.where(F.col("decoded")).withColumn("valid_time", parse_instant_ms(F.col(time_field)))
    after_epoch = ts_to_millis(F.col("valid_time")) > 0
    scanned = running(
        decoded,
        [partition_col],
        ["seq"],
        [Running("stream_time", "max", F.when(after_epoch, F.col("valid_time")))],
        inclusive=False,
        splits=splits,
        carried=carried,
    )
    return (
        scanned.withColumn("fallback", F.col("valid_time").isNotNull() & ~after_epoch)
        .withColumn(
            "event_time",
            F.when(~F.col("fallback"), F.col("valid_time")).otherwise(F.col("stream_time")),
        )
        .withColumn("fallback", F.col("fallback") & F.col("event_time").isNotNull())
        .withColumn("timed", F.col("event_time").isNotNull())
    )


def feed_rejects(lines: DataFrame, fields: dict[str, str], splits: list[float] | None = None) -> DataFrame:
    """Every non-blank line that cannot become a timed record, with the first
    reason: ``no_separator``, ``bad_payload`` or ``bad_time``."""
    return _rejected(decode_feed(split_keyed_lines(lines), fields), timed_feed(lines, fields, splits=splits))


def _rejected(decoded: DataFrame, timed: DataFrame) -> DataFrame:
    undecoded = decoded.where(~F.col("decoded")).select(
        "seq", "partition", "line",
        F.when(~F.col("has_separator"), F.lit("no_separator")).otherwise(F.lit("bad_payload")).alias("reason"),
    )
    untimed = timed.where(~F.col("timed")).select("seq", "partition", "line", F.lit("bad_time").alias("reason"))
    return undecoded.unionByName(untimed)


def timed_and_rejected(lines: DataFrame, fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The lines with an event time, and those that :func:`feed_rejects` lists,
    from one decoding, kept in the checkpoint folder."""
    work_root(lines.sparkSession)
    decoded = decode_feed(split_keyed_lines(lines), fields).drop("payload").checkpoint()
    timed = with_event_time(decoded, splits=range_bucket_splits(lines, "seq"))
    return timed.where(F.col("timed")), _rejected(decoded, timed)
