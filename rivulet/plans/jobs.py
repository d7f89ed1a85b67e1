"""Jobs with outputs: streams, side outputs and logs.

Each function takes ``(spark, root)``, runs in a fresh folder under the
session's work root (``spark.checkpoint.dir``), writes its outputs there and
returns the main output as a reader sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import retail as R
from rivulet.operators.baskets import item_demand
from rivulet.operators.visits import page_traffic, purchase_visits
from rivulet.operators.windows import outages
from rivulet.plans import feeds, ledger, retail
from rivulet.session import new_run_dir, use_utc
from rivulet.sources.changelog import version_history
from rivulet.sources.feeds import timed_and_rejected
from rivulet.sources.tables import read_log
from rivulet.streaming import changelogs, windows
from rivulet.streaming import jobs as J
from rivulet.streaming.enrichment import enrich_purchases_stream
from rivulet.streaming.runs import append_part, log_chunks, over_arrivals
from rivulet.streaming.sinks import log_lines

# Logs of the per-trigger jobs arrive in so many parts.
ARRIVALS = 3


# -- sources and sinks --------------------------------------------------------

def source_stream(spark: SparkSession, root: str) -> DataFrame:
    """text_lines read as a stream from its earliest row, every row once."""
    return J.copy_log(spark, root, new_run_dir(spark, "source_stream"))


def source_multi(spark: SparkSession, root: str) -> DataFrame:
    """All ``*_feed`` logs as one stream tagged with their topic."""
    return J.read_feeds(spark, root, new_run_dir(spark, "source_multi"))


def source_global_table(spark: SparkSession, root: str) -> DataFrame:
    """The profile changelog kept as a replicated lookup table."""
    return J.global_profiles(spark, root, new_run_dir(spark, "source_global_table"))


def stream_join_lookup_left(spark: SparkSession, root: str) -> DataFrame:
    """Purchases enriched on a stream with the replicated profile table."""
    return J.lookup_join_stream(spark, root, new_run_dir(spark, "stream_join_lookup_left"))


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Decoded invoice lines appended exactly once to an output folder."""
    return J.append_decoded_invoices(spark, root, new_run_dir(spark, "sink_append"))


def sink_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Running invoice count and total per store, read as one row per store."""
    return J.store_totals_upsert(spark, root, new_run_dir(spark, "sink_upsert"))


def sink_foreach(spark: SparkSession, root: str) -> DataFrame:
    """One formatted log line per decoded invoice record."""
    return J.invoice_line_log(spark, root, new_run_dir(spark, "sink_foreach"))


def publish_atomic(spark: SparkSession, root: str) -> DataFrame:
    """Committed transactions as readers of the two ledgers see them."""
    return J.publish_transactions(spark, root, new_run_dir(spark, "publish_atomic"))


def stage_through(spark: SparkSession, root: str) -> DataFrame:
    """Votes staged through an intermediate table and read back as a table."""
    staged = changelogs.stage_votes(spark, root, new_run_dir(spark, "stage_through"))
    return changelogs.read_staged_as_table(spark, staged)


def dedup_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeat lines without repeats of the same line within ten minutes."""
    return J.dedup_lines_stream(spark, root, new_run_dir(spark, "dedup_feed_lines"))


def stream_dedup_retries(spark: SparkSession, root: str) -> DataFrame:
    """Deposits without redeliveries, remembering each send for a day."""
    return J.dedup_sends_stream(spark, root, new_run_dir(spark, "stream_dedup_retries"))


# -- the applications ---------------------------------------------------------

def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return J.word_count_stream(spark, root, new_run_dir(spark, "word_count_job"))


def favourite_colour_job(spark: SparkSession, root: str) -> DataFrame:
    counts = changelogs.favourite_colour_stream(spark, root, new_run_dir(spark, "favourite_colour_job"))
    return counts.latest(spark).select("colour", "n")


def bank_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return J.bank_balance_stream(spark, root, new_run_dir(spark, "bank_balance_job"))


def purchase_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    out = enrich_purchases_stream(spark, root, new_run_dir(spark, "purchase_enrichment_job"))
    return out.read(spark, "all").select("seq", "key", "purchase", "profile", "joined")


def pos_routing_job(spark: SparkSession, root: str) -> DataFrame:
    out = J.route_invoices_stream(spark, root, new_run_dir(spark, "pos_routing_job"))
    return out.read(spark, "items").drop("batch_id")


def invoice_window_job(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows per record key from a stream of raw invoice lines, kept
    current. Every window update is a line of the output ``log``, and lines that
    don't decode go to ``rejects``. Lines are late once their partition's
    stream time is 24 hours past the window's end."""
    use_utc(spark)
    out = windows.window_counts_stream(spark, root, new_run_dir(spark, "invoice_window_job"), "invoice_feed", 300_000, 86_400_000)
    return out.state(spark, "counts")


def heartbeat_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Final verdict per application and minute, from a stream that holds
    each minute until its partition's stream time reaches the minute's end
    and then emits it once; one alert line per verdict goes to the log."""
    use_utc(spark)
    work = new_run_dir(spark, "heartbeat_monitor_job")
    minutes = windows.closed_windows_stream(spark, root, work, "heartbeat_feed", 60_000, 0, drop_at_bound=True)
    verdicts = minutes.withColumn("status", F.when(F.col("n") > 2, F.lit("alive")).otherwise(F.lit("failed")))
    alerts = verdicts.select(F.format_string("app %s partition %d minute %s: %s (%d beats)", "key", "partition",
                                             F.col("window_start").cast("string"), "status", "n").alias("log_line"))
    log_lines(alerts)
    alerts.write.text(f"{work}/alerts")
    return verdicts


def window_final(spark: SparkSession, root: str) -> DataFrame:
    """5-minute invoice windows emitted once each, when their partition's
    stream time passes window end plus the 2-minute grace."""
    use_utc(spark)
    work = new_run_dir(spark, "window_final")
    return windows.closed_windows_stream(spark, root, work, "invoice_feed", 300_000, 120_000, drop_at_bound=False)


def click_session_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user and session from a log that arrives in parts. The stream
    writes each session once it is closed; those that are still open when the
    input ends follow."""
    work = new_run_dir(spark, "click_session_job")
    out = over_arrivals(spark, root, "click_feed", f"{work}/arrivals", ARRIVALS,
                        lambda arrivals: windows.click_sessions_stream(spark, arrivals, work))
    return out.read(spark, "closed", windows.SESSIONS).unionByName(out.state(spark, "open"))


def profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every profile version with the time it began and ended, kept as a table."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'profile_history_job')}/history"
    version_history(read_log(spark, root, "profile_updates")).write.parquet(path)
    return spark.read.parquet(path)


def app_outage_job(spark: SparkSession, root: str) -> DataFrame:
    """Each application's runs of failed and silent minutes; lines that aren't
    heartbeats go to the rejects output."""
    feeds.feed_rejects(spark, root, only="heartbeat_feed").write.parquet(f"{new_run_dir(spark, 'app_outage_job')}/rejects")
    return outages(feeds.timed(spark, root, "heartbeat_feed").select("key", "event_time"))


def ledger_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Account balances of both ledgers; data rows that are no entries go to the
    rejects output."""
    ledger.rejected_entries(spark, root).write.parquet(f"{new_run_dir(spark, 'ledger_balance_job')}/rejects")
    return ledger.ledger_balances(spark, root)


def _clicks_without_rejects(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Timed clicks by page; lines that aren't clicks go to the job's rejects output."""
    use_utc(spark)
    clicks, rejects = timed_and_rejected(read_log(spark, root, "click_feed"), feeds.CLICK)
    rejects.write.parquet(f"{new_run_dir(spark, job)}/rejects")
    return feeds.page_clicks(clicks)


def page_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """Views, entries, exits and bounces of every page."""
    return page_traffic(_clicks_without_rejects(spark, root, "page_traffic_job"))


def purchase_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the site visit before it."""
    return purchase_visits(read_log(spark, root, "purchases"), _clicks_without_rejects(spark, root, "purchase_attribution_job"))


def item_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual units per item for each day of the latest week. The
    forecasts for the week to come go to the output ``coming_week``."""
    use_utc(spark)
    proof, coming = item_demand(read_log(spark, root, "pos_invoices"))
    coming.write.parquet(f"{new_run_dir(spark, 'item_demand_job')}/coming_week")
    return proof


# -- side outputs -------------------------------------------------------------

def ingest_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Key and payload of each invoice line; lines without a separator are
    written to the job's rejects output."""
    feeds.keyed_line_rejects(spark, root).write.parquet(f"{new_run_dir(spark, 'ingest_keyed_lines')}/rejects")
    return feeds.ingest_keyed_lines(spark, root)


def ingest_json_typed(spark: SparkSession, root: str, fail_fast: bool = False) -> DataFrame:
    """Typed invoice records. Undecodable lines go to the rejects table, or
    with ``fail_fast`` the first one raises."""
    rejects = feeds.typed_rejects(spark, root)
    if fail_fast:
        first = rejects.orderBy("seq").limit(1).collect()
        if first:
            raise ValueError(f"undecodable invoice line at seq {first[0]['seq']}: {first[0]['line']!r}")
    else:
        rejects.write.parquet(f"{new_run_dir(spark, 'ingest_json_typed')}/rejects")
    return feeds.ingest_json_typed(spark, root)


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time per invoice line; lines without one go to the rejects output."""
    feeds.feed_rejects(spark, root, only="invoice_feed").write.parquet(
        f"{new_run_dir(spark, 'assign_event_time')}/rejects")
    return feeds.assign_event_time(spark, root)


def late_invoice_report(spark: SparkSession, root: str) -> DataFrame:
    """Late lines per partition and key; the late lines themselves are written
    to the job's side output, and the report is built from that output."""
    path = f"{new_run_dir(spark, 'late_invoice_report')}/late"
    feeds.late_invoice_lines(spark, root).select(
        "seq", "partition", "key", "line", "event_time", "stream_time").write.parquet(path)
    return feeds.late_report(spark.read.parquet(path))


def pos_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Home-delivery invoices, also written to the shipments output."""
    out = retail.pos_shipments(spark, root)
    out.write.parquet(f"{new_run_dir(spark, 'pos_shipments')}/shipments")
    return out


def pos_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty notifications, also written to the notifications output."""
    out = retail.pos_loyalty(spark, root)
    out.write.parquet(f"{new_run_dir(spark, 'pos_loyalty')}/notifications")
    return out


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Invoices as keyed JSON text, written as ``KEY:{json}`` lines."""
    use_utc(spark)
    out = R.invoice_json(read_log(spark, root, "pos_invoices"))
    out.select(F.concat(F.coalesce("key", F.lit("")), F.lit(":"), "json")).write.text(
        f"{new_run_dir(spark, 'export_json')}/lines")
    return out


# -- per-trigger streams ------------------------------------------------------

def stream_window_updates(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "stream_window_updates")
    return over_arrivals(spark, root, "invoice_feed", f"{work}/arrivals", ARRIVALS, lambda arrivals: J.window_updates_stream(spark, arrivals, work))


def stream_watermark_windows(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "stream_watermark_windows")
    return over_arrivals(spark, root, "invoice_feed", f"{work}/arrivals", ARRIVALS, lambda arrivals: J.watermark_windows_stream(spark, arrivals, work))


def stream_closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "stream_closed_sessions")
    return over_arrivals(spark, root, "click_feed", f"{work}/arrivals", ARRIVALS, lambda arrivals: J.closed_sessions_stream(spark, arrivals, work))


def stream_colour_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per trigger, the new count of each colour whose count changed. The
    votes arrive in chunks and both stages of the job resume from their
    checkpoints after each arrival."""
    use_utc(spark)
    work = new_run_dir(spark, "stream_colour_count_updates")
    arrivals = f"{work}/arrivals"
    counts = None
    for chunk in log_chunks(read_log(spark, root, "colour_votes"), ARRIVALS):
        append_part(chunk, f"{arrivals}/colour_votes.parquet")
        counts = changelogs.favourite_colour_stream(spark, arrivals, work)
    return counts.updates(spark).select("batch_id", "colour", "n")


def stream_heartbeat_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "stream_heartbeat_alerts")
    return over_arrivals(spark, root, "heartbeat_feed", f"{work}/arrivals", ARRIVALS, lambda arrivals: J.heartbeat_alerts_stream(spark, arrivals, work))


# -- per-record changelogs and folds on a stream ------------------------------

def stream_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Each word's running count after every occurrence, from a stream."""
    work = new_run_dir(spark, "stream_count_changelog")
    return changelogs.word_changelog_stream(spark, root, work)


def stream_bank_balance_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The balance state after every counted deposit, from a stream."""
    work = new_run_dir(spark, "stream_bank_balance_changelog")
    return changelogs.balance_changelog_stream(spark, root, work)


def stream_latest_value_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the per-colour favourite counts, from a stream."""
    work = new_run_dir(spark, "stream_latest_value_changelog")
    return changelogs.colour_changelog_stream(spark, root, work)


def stream_aggregate_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-user purchase fold kept as an upsert output of a stream."""
    work = new_run_dir(spark, "stream_aggregate_by_key")
    return J.purchase_fold_stream(spark, root, work)
