"""Jobs over the raw ``KEY:{json}`` feeds: invoices, clicks and heartbeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.timefmt import ts_to_millis
from rivulet.operators import sessions as S
from rivulet.operators import visits as V
from rivulet.operators.scan import range_bucket_splits
from rivulet.operators.windows import (
    closed_windows, count_windows, lag_summary, past_grace, past_retention, plus, with_window,
)
from rivulet.session import use_utc, work_root
from rivulet.sources import feeds as FD
from rivulet.sources.tables import read_log

INVOICE = FD.FEED_FIELDS["invoice_feed"]
CLICK = FD.FEED_FIELDS["click_feed"]
HEARTBEAT = FD.FEED_FIELDS["heartbeat_feed"]
# Late rows are accepted until stream time passes window end by this much.
INVOICE_GRACE = "2 minutes"


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, root, name)


def timed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Decoded lines of a feed with ``event_time`` and ``stream_time``; only
    lines that got an event time."""
    raw = _feed(spark, root, name)
    splits = range_bucket_splits(raw, "seq")
    return FD.timed_feed(raw, FD.FEED_FIELDS[name], splits=splits).where(F.col("timed"))


def ingest_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """``seq, partition, key, payload`` of invoice lines with a separator."""
    keyed = FD.split_keyed_lines(_feed(spark, root, "invoice_feed"))
    return keyed.where(F.col("has_separator")).select("seq", "partition", "key", "payload")


def keyed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank invoice lines without a separator."""
    keyed = FD.split_keyed_lines(_feed(spark, root, "invoice_feed"))
    return keyed.where(~F.col("has_separator")).select("seq", "partition", "line")


def decoded_invoices(spark: SparkSession, root: str) -> DataFrame:
    return FD.decode_feed(FD.split_keyed_lines(_feed(spark, root, "invoice_feed")), INVOICE)


def ingest_json_typed(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, InvoiceNumber, CreatedTime, StoreID, TotalAmount``."""
    return decoded_invoices(spark, root).where(F.col("decoded")).select("seq", "key", *INVOICE)


def typed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``seq, line`` of invoice lines that do not decode."""
    return decoded_invoices(spark, root).where(~F.col("decoded")).select("seq", "partition", "line")


def store_key_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """``key, store_id, n`` for decoded lines whose key differs from StoreID."""
    d = decoded_invoices(spark, root).where(F.col("decoded"))
    return (
        d.where(~F.col("key").eqNullSafe(F.col("StoreID")))
        .groupBy("key", F.col("StoreID").alias("store_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """``seq, partition, key, event_time, fallback`` of timed invoice lines."""
    return timed(spark, root, "invoice_feed").select("seq", "partition", "key", "event_time", "fallback")


def feed_rejects(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """``topic, seq, partition, line, reason`` across the three feeds (or
    the one named by ``only``)."""
    use_utc(spark)
    out = None
    for name, fields in FD.FEED_FIELDS.items():
        if only and name != only:
            continue
        raw = read_log(spark, root, name)
        rej = FD.feed_rejects(raw, fields, splits=range_bucket_splits(raw, "seq"))
        rej = rej.select(F.lit(name).alias("topic"), "seq", "partition", "line", "reason")
        out = rej if out is None else out.unionByName(rej)
    return out


def invoice_windows(spark: SparkSession, root: str) -> DataFrame:
    """``key, window_start, window_end, n``: 5-minute windows per record key,
    late lines kept until stream time passes window end by 24 hours."""
    kept = with_window(timed(spark, root, "invoice_feed"), "5 minutes").where(~past_retention())
    return count_windows(kept, ["key"]).drop("latest")


def window_hopping(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows advancing every minute, per record key."""
    t = timed(spark, root, "invoice_feed")
    recent = t.where(~F.coalesce(F.col("stream_time") >= plus(F.col("event_time"), "24 hours"), F.lit(False)))
    return count_windows(with_window(recent, "5 minutes", "1 minute"), ["key"]).drop("latest")


def _graced(spark: SparkSession, root: str) -> DataFrame:
    return with_window(timed(spark, root, "invoice_feed"), "5 minutes")


def window_grace(spark: SparkSession, root: str, grace: str = INVOICE_GRACE) -> DataFrame:
    """``partition, key, window_start, window_end, n`` with a grace period."""
    return count_windows(_graced(spark, root).where(~past_grace(grace)), ["partition", "key"]).drop("latest")


def window_final(spark: SparkSession, root: str, grace: str = INVOICE_GRACE) -> DataFrame:
    """Windows of :func:`window_grace` emitted once, after they close."""
    counts = count_windows(_graced(spark, root).where(~past_grace(grace)), ["partition", "key"])
    return closed_windows(counts, grace).select("partition", "key", "window_start", "window_end", "n")


def late_invoice_lines(spark: SparkSession, root: str, grace: str = INVOICE_GRACE) -> DataFrame:
    """The side output: timed invoice lines dropped as too late."""
    return _graced(spark, root).where(past_grace(grace))


def late_invoice_report(spark: SparkSession, root: str, grace: str = INVOICE_GRACE) -> DataFrame:
    """``partition, key, late, max_behind_ms`` of late invoice lines."""
    return late_report(late_invoice_lines(spark, root, grace))


def late_report(late: DataFrame) -> DataFrame:
    """Summary of late lines (``partition, key, event_time, stream_time``)."""
    behind = ts_to_millis(F.col("stream_time")) - ts_to_millis(F.col("event_time"))
    return late.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("late"), F.max(behind).alias("max_behind_ms"))


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """``topic, partition, lines, late, p99_ms, p999_ms, max_ms``: how far the lines
    of each feed partition lag behind the latest event time before them. A
    watermark delay of ``p999_ms`` would lose one line in a thousand."""
    behind = ts_to_millis(F.col("stream_time")) - ts_to_millis(F.col("event_time"))
    lag = F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).alias("lag_ms")
    counts = [timed(spark, root, name).groupBy(F.lit(name).alias("topic"), "partition", lag).agg(F.count(F.lit(1)).alias("n"))
              for name in FD.FEED_FIELDS]
    work_root(spark)  # several passes follow; the lines are decoded for the first only
    return lag_summary(reduce(DataFrame.unionByName, counts).checkpoint(), ["topic", "partition"])


def retained_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Timed clicks, dropping those over 24 hours behind stream time."""
    t = timed(spark, root, "click_feed")
    return t.where(~F.coalesce(F.col("stream_time") > plus(F.col("event_time"), "24 hours"), F.lit(False)))


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """``key, session_start, session_end, n`` with a 5-minute gap."""
    return S.sessions(retained_clicks(spark, root))


def session_stats_per_user(spark: SparkSession, root: str) -> DataFrame:
    """``key, sessions, clicks, longest_ms``."""
    return S.session_stats(click_sessions(spark, root))


def click_path_transitions(spark: SparkSession, root: str) -> DataFrame:
    """``current, next, n`` over every decoded click."""
    d = FD.decode_feed(FD.split_keyed_lines(_feed(spark, root, "click_feed")), CLICK).where(F.col("decoded"))
    return d.groupBy(F.col("CurrentLink").alias("current"), F.col("NextLink").alias("next")).agg(
        F.count(F.lit(1)).alias("n")
    )


def page_clicks(clicks: DataFrame) -> DataFrame:
    """Every timed click, late ones too, with the ``page`` it led to."""
    return clicks.select("key", "seq", "event_time", F.col("NextLink").alias("page"))


def page_traffic(spark: SparkSession, root: str) -> DataFrame:
    """``page, views, entries, exits, bounces``."""
    return V.page_traffic(page_clicks(timed(spark, root, "click_feed")))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the site visit that its user had begun before it."""
    return V.purchase_visits(read_log(spark, root, "purchases"), page_clicks(timed(spark, root, "click_feed")))


def approx_distinct_users_per_page_hour(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """``page, window_start, users_est``: distinct users landing on each page
    per hour of event time, from HLL sketches merged across tasks."""
    t = with_window(timed(spark, root, "click_feed"), "1 hour")
    return t.groupBy(F.col("NextLink").alias("page"), "window_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("UserID", lg_config_k)).alias("users_est")
    )


def heartbeat_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``partition, key, window_start, window_end, n, status`` per closed
    minute: alive above two beats, failed otherwise. A beat is dropped once
    its partition's stream time has reached the minute's end."""
    t = with_window(timed(spark, root, "heartbeat_feed"), "60 seconds")
    kept = t.where(~F.coalesce(F.col("stream_time") >= F.col("window_end"), F.lit(False)))
    counts = count_windows(kept, ["partition", "key"])
    closed = closed_windows(counts, "0 seconds")
    status = F.when(F.col("n") > 2, F.lit("alive")).otherwise(F.lit("failed"))
    return closed.select("partition", "key", "window_start", "window_end", "n", status.alias("status"))


def heartbeat_silent_minutes(spark: SparkSession, root: str) -> DataFrame:
    """``key, window_start, window_end`` of every minute between the first and
    the last beat of an application in which it sent none."""
    minute, step = F.window("event_time", "1 minute")["start"].alias("minute"), F.expr("INTERVAL 1 minute")
    beats = timed(spark, root, "heartbeat_feed").select("key", minute).distinct()
    following = F.lead("minute").over(Window.partitionBy("key").orderBy("minute"))  # one row for each minute of an application
    gaps = beats.withColumn("next", following).where(F.col("next") > F.col("minute") + step)
    silent = gaps.select("key", F.explode(F.sequence(F.col("minute") + step, F.col("next") - step, step)).alias("window_start"))
    return silent.withColumn("window_end", F.col("window_start") + step)


def heartbeat_failed_minutes(spark: SparkSession, root: str) -> DataFrame:
    """``key, day, alive, failed`` closed minutes per application and UTC day."""
    v = heartbeat_verdicts(spark, root)
    return v.groupBy("key", F.to_date("window_start").alias("day")).agg(
        F.count(F.when(F.col("status") == "alive", 1)).alias("alive"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    )


# Reference SQL (DuckDB, session time zone UTC) for the batch results above.
# ``_timed_sql`` mirrors the decoding and event-time rules of the feed jobs
# with ordinary (unbucketed) window functions.

_ISO_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z'"


def _decode_sql(feed: str) -> str:
    fields = FD.FEED_FIELDS[feed]
    allowed = ", ".join(f"'{f}'" for f in fields)
    checks, values = [], []
    for f, kind in fields.items():
        t = f"json_type(pj, '$.{f}')"
        s = f"json_extract_string(pj, '$.{f}')"
        if kind == "text":
            checks.append(f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))")
            values.append(f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {s} END AS {f}")
        else:
            num = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) " \
                  f"WHEN {t} = 'VARCHAR' THEN try_cast({s} AS DOUBLE) END"
            checks.append(f"({t} IS NULL OR {t} = 'NULL' OR ({num}) IS NOT NULL)")
            values.append(f"{num} AS {f}")
    return rf"""
WITH raw AS (SELECT * FROM {feed} WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')),
kp AS (
  SELECT *, strpos(line, ':') > 0 AS has_sep,
    CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
    CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS payload
  FROM raw
),
kj AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM kp),
j AS (SELECT *, coalesce(has_sep AND json_type(pj) = 'OBJECT', false) AS obj FROM kj),
dj AS (
  SELECT *, obj AND coalesce(list_has_all([{allowed}], json_keys(pj)) AND {' AND '.join(checks)}, false)
    AS decoded FROM j
),
dec AS (SELECT seq, ts, partition, line, has_sep, key, decoded, {', '.join(values)} FROM dj WHERE decoded)
"""


def _timed_sql(feed: str) -> str:
    return _decode_sql(feed) + rf""",
v AS (
  SELECT *, CASE WHEN regexp_full_match(CreatedTime, {_ISO_SQL})
                 THEN CAST(floor(epoch_us(try_cast(CreatedTime AS TIMESTAMPTZ)) / 1000) AS BIGINT) END AS valid_ms
  FROM dec
),
st AS (
  SELECT *, max(CASE WHEN valid_ms > 0 THEN valid_ms END) OVER (PARTITION BY partition ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
  FROM v
),
timed AS (
  SELECT *, CASE WHEN valid_ms > 0 THEN valid_ms WHEN valid_ms <= 0 THEN stream_ms END AS event_ms,
         valid_ms <= 0 AS fallback
  FROM st WHERE valid_ms > 0 OR (valid_ms <= 0 AND stream_ms IS NOT NULL)
)
"""


def _window_sql(size_ms: int) -> str:
    return f"CAST(floor(event_ms / {size_ms}) * {size_ms} AS BIGINT)"


INGEST_KEYED_LINES_SQL = r"""
SELECT seq, partition, substr(line, 1, strpos(line, ':') - 1) AS key, substr(line, strpos(line, ':') + 1) AS payload
FROM invoice_feed WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*') AND strpos(line, ':') > 0"""

INGEST_JSON_TYPED_SQL = _decode_sql("invoice_feed") + """
SELECT seq, key, InvoiceNumber, CreatedTime, StoreID, TotalAmount FROM dec"""

STORE_KEY_MISMATCH_REPORT_SQL = _decode_sql("invoice_feed") + """
SELECT key, StoreID AS store_id, count(*) AS n FROM dec WHERE key IS DISTINCT FROM StoreID GROUP BY ALL"""

ASSIGN_EVENT_TIME_SQL = _timed_sql("invoice_feed") + """
SELECT seq, partition, key, epoch_ms(event_ms) AS event_time, fallback FROM timed"""

INVOICE_WINDOWS_SQL = _timed_sql("invoice_feed") + f"""
, w AS (SELECT *, {_window_sql(300000)} AS ws FROM timed)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS n
FROM w WHERE stream_ms IS NULL OR stream_ms < ws + 300000 + 86400000 GROUP BY ALL"""

WINDOW_HOPPING_SQL = _timed_sql("invoice_feed") + """
, kept AS (SELECT * FROM timed WHERE stream_ms IS NULL OR stream_ms < event_ms + 86400000)
, w AS (
  SELECT key, CAST(floor(event_ms / 60000) * 60000 AS BIGINT) - 60000 * k AS ws
  FROM kept, range(0, 5) r(k)
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS n FROM w GROUP BY ALL"""

_GRACED = _timed_sql("invoice_feed") + f"""
, w AS (SELECT *, {_window_sql(300000)} AS ws FROM timed)
, counted AS (SELECT * FROM w WHERE stream_ms IS NULL OR stream_ms <= ws + 300000 + 120000)
"""

WINDOW_GRACE_SQL = _GRACED + """
SELECT partition, key, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS n
FROM counted GROUP BY ALL"""

WINDOW_FINAL_SQL = _GRACED + """
, fin AS (SELECT partition, max(event_ms) AS final_ms FROM timed GROUP BY partition)
SELECT c.partition, key, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS n
FROM counted c JOIN fin USING (partition) WHERE ws + 300000 + 120000 <= final_ms GROUP BY ALL"""

LATE_INVOICE_REPORT_SQL = _timed_sql("invoice_feed") + f"""
, w AS (SELECT *, {_window_sql(300000)} AS ws FROM timed)
SELECT partition, key, count(*) AS late, max(stream_ms - event_ms) AS max_behind_ms
FROM w WHERE stream_ms > ws + 300000 + 120000 GROUP BY ALL"""

_SESSIONS = _timed_sql("click_feed") + """
, kept AS (SELECT * FROM timed WHERE stream_ms IS NULL OR stream_ms <= event_ms + 86400000)
, g AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, seq) <= 300000
                 THEN 0 ELSE 1 END AS brk
  FROM kept
)
, x AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY event_ms, seq) AS sid FROM g)
, sessions AS (
  SELECT key, min(event_ms) AS s_ms, max(event_ms) AS e_ms, count(*) AS n FROM x GROUP BY key, sid
)
"""

CLICK_SESSIONS_SQL = _SESSIONS + """
SELECT key, epoch_ms(s_ms) AS session_start, epoch_ms(e_ms) AS session_end, n FROM sessions"""

SESSION_STATS_PER_USER_SQL = _SESSIONS + """
SELECT key, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS clicks, max(e_ms - s_ms) AS longest_ms
FROM sessions GROUP BY key"""

CLICK_PATH_TRANSITIONS_SQL = _decode_sql("click_feed") + """
SELECT CurrentLink AS current, NextLink AS next, count(*) AS n FROM dec GROUP BY ALL"""

_VISITS = _timed_sql("click_feed") + """
, g AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, seq) <= 300000
                 THEN 0 ELSE 1 END AS brk
  FROM timed
)
, x AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY event_ms, seq) AS visit FROM g)
, steps AS (
  SELECT key, seq, event_ms, NextLink AS page, first_value(NextLink) OVER w AS entry_page,
         first_value(event_ms) OVER w AS start_ms, row_number() OVER w AS clicks,
         row_number() OVER (PARTITION BY key, visit ORDER BY event_ms DESC, seq DESC) AS clicks_left
  FROM x WINDOW w AS (PARTITION BY key, visit ORDER BY event_ms, seq)
)
"""

PAGE_TRAFFIC_SQL = _VISITS + """
SELECT page, count(*) AS views, count(*) FILTER (WHERE clicks = 1) AS entries,
       count(*) FILTER (WHERE clicks_left = 1) AS exits,
       count(*) FILTER (WHERE clicks = 1 AND clicks_left = 1) AS bounces
FROM steps GROUP BY page"""

PURCHASE_ATTRIBUTION_SQL = _VISITS + """
, l AS (SELECT *, row_number() OVER (PARTITION BY key, event_ms ORDER BY seq DESC) AS nth FROM steps)
SELECT p.seq, p.key, p.value AS purchase, l.page AS last_page, epoch_ms(l.event_ms) AS last_click, l.entry_page,
       epoch_ms(l.start_ms) AS visit_start, coalesce(l.clicks, 0) AS clicks
FROM (SELECT *, epoch_us(ts) AS us FROM purchases WHERE key IS NOT NULL AND value IS NOT NULL) p
ASOF LEFT JOIN (SELECT *, event_ms * 1000 AS us FROM l WHERE nth = 1) l ON p.key = l.key AND p.us >= l.us"""

_HEARTBEATS = _timed_sql("heartbeat_feed") + f"""
, w AS (SELECT *, {_window_sql(60000)} AS ws FROM timed)
, counted AS (SELECT * FROM w WHERE stream_ms IS NULL OR stream_ms < ws + 60000)
, fin AS (SELECT partition, max(event_ms) AS final_ms FROM timed GROUP BY partition)
, verdicts AS (
  SELECT c.partition, key, ws, count(*) AS n FROM counted c JOIN fin USING (partition)
  WHERE ws + 60000 <= final_ms GROUP BY ALL
)
"""

HEARTBEAT_VERDICTS_SQL = _HEARTBEATS + """
SELECT partition, key, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, n,
       CASE WHEN n > 2 THEN 'alive' ELSE 'failed' END AS status
FROM verdicts"""

HEARTBEAT_SILENT_MINUTES_SQL = _timed_sql("heartbeat_feed") + f"""
, m AS (SELECT DISTINCT key, {_window_sql(60000)} AS ws FROM timed)
, every AS (SELECT key, unnest(range(min(ws), max(ws), 60000)) AS ws FROM m GROUP BY key)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end FROM every ANTI JOIN m USING (key, ws)"""

HEARTBEAT_FAILED_MINUTES_SQL = _HEARTBEATS + """
SELECT key, CAST(epoch_ms(ws) AS DATE) AS day, count(*) FILTER (WHERE n > 2) AS alive,
       count(*) FILTER (WHERE n <= 2) AS failed
FROM verdicts GROUP BY ALL"""


DEDUP_FEED_LINES_SQL = r"""
WITH l AS (SELECT * FROM heartbeat_feed WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')),
p AS (SELECT *, max(ts) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prev FROM l)
SELECT seq, ts, partition, line FROM p WHERE prev IS NULL OR prev < ts - INTERVAL 10 MINUTE"""

SOURCE_MULTI_SQL = """
SELECT 'invoice_feed' AS topic, seq, ts, partition, line FROM invoice_feed
UNION ALL SELECT 'click_feed', seq, ts, partition, line FROM click_feed
UNION ALL SELECT 'heartbeat_feed', seq, ts, partition, line FROM heartbeat_feed"""


def dedup_feed_lines_batch(spark: SparkSession, root: str, horizon: str = "10 minutes") -> DataFrame:
    """Batch form of the repeat filter: ``seq, ts, partition, line`` of
    non-blank heartbeat lines not repeated within ``horizon``."""
    from rivulet.operators.dedup import drop_repeats_within

    raw = _feed(spark, root, "heartbeat_feed")
    lines = raw.where(~FD.is_blank(F.col("line")))
    return drop_repeats_within(lines, ["line"], horizon, splits=range_bucket_splits(raw, "seq"))


def _rejects_sql(feed: str) -> str:
    return _timed_sql(feed) + rf"""
SELECT '{feed}' AS topic, seq, partition, line,
       CASE WHEN NOT has_sep THEN 'no_separator' ELSE 'bad_payload' END AS reason
FROM dj WHERE NOT decoded
UNION ALL
SELECT '{feed}', seq, partition, line, 'bad_time' FROM st
WHERE NOT (valid_ms > 0 OR (valid_ms <= 0 AND stream_ms IS NOT NULL)) OR valid_ms IS NULL
"""


FEED_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_rejects_sql(feed)})" for feed in FD.FEED_FIELDS
)


def _lags_sql(feed: str) -> str:
    return _timed_sql(feed) + f"SELECT '{feed}' AS topic, partition, greatest(coalesce(stream_ms - event_ms, 0), 0) AS lag FROM timed"


FEED_LATENESS_SQL = f"""
SELECT topic, partition, count(*) AS lines, count(*) FILTER (WHERE lag > 0) AS late,
       quantile_disc(lag, 0.99) AS p99_ms, quantile_disc(lag, 0.999) AS p999_ms, max(lag) AS max_ms
FROM ({" UNION ALL ".join(f"SELECT * FROM ({_lags_sql(feed)})" for feed in FD.FEED_FIELDS)}) GROUP BY ALL"""
