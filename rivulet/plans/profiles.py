"""Jobs over ``purchases`` and the ``profile_updates`` changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.operators.purchases import amount_of, sku_of, tier_of
from rivulet.session import use_utc
from rivulet.sources.changelog import read_as_table
from rivulet.sources.tables import read_log


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, root, name)


def source_table(spark: SparkSession, root: str) -> DataFrame:
    """``key, value, seq`` of every live profile."""
    return read_as_table(_read(spark, root, "profile_updates"))


def profile_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """``tier, n``: live profiles per tier; tiers that emptied stay at 0."""
    log = _read(spark, root, "profile_updates")
    named = log.where(F.col("value").isNotNull()).select(tier_of(F.col("value")).alias("tier")).distinct()
    live = read_as_table(log).groupBy(tier_of(F.col("value")).alias("tier")).agg(F.count(F.lit(1)).alias("n"))
    cond = named["tier"].eqNullSafe(live["tier"])
    return named.join(live, cond, "left").select(named["tier"], F.coalesce(live["n"], F.lit(0)).cast("long").alias("n"))


def join_lookup(spark: SparkSession, root: str, how: str) -> DataFrame:
    table = read_as_table(_read(spark, root, "profile_updates"))
    return J.lookup_join(_read(spark, root, "purchases"), table, how)


def join_lookup_inner(spark: SparkSession, root: str) -> DataFrame:
    """Purchases joined to the current profile, misses dropped."""
    return join_lookup(spark, root, "inner")


def join_lookup_left(spark: SparkSession, root: str) -> DataFrame:
    """Purchases joined to the current profile, misses kept."""
    return join_lookup(spark, root, "left")


def join_asof(spark: SparkSession, root: str, how: str) -> DataFrame:
    purchases = _read(spark, root, "purchases")
    profiles = _read(spark, root, "profile_updates")
    return J.asof_join(purchases, profiles, how)


def enrichment_hits_by_day(spark: SparkSession, root: str) -> DataFrame:
    """``day, hits, misses``: purchases of each UTC day that found a profile in
    force when they arrived, and those that found none."""
    enriched = J.with_version_in_force(_read(spark, root, "purchases"), _read(spark, root, "profile_updates"))
    return enriched.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("profile").alias("hits"), F.count_if(F.col("profile").isNull()).alias("misses"))


def join_asof_inner(spark: SparkSession, root: str) -> DataFrame:
    """Purchases joined to the profile in force when they arrived, misses dropped."""
    return join_asof(spark, root, "inner")


def join_asof_left(spark: SparkSession, root: str) -> DataFrame:
    """Purchases joined to the profile in force when they arrived, misses kept."""
    return join_asof(spark, root, "left")


def enriched_purchase_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """``tier, purchases, amount`` by the tier in force at purchase time."""
    enriched = join_asof(spark, root, "left")
    return enriched.groupBy(tier_of(F.col("profile")).alias("tier")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(amount_of(F.col("purchase"))).alias("amount")
    )


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """``key, n`` of purchases with a key and a value."""
    return J.usable_facts(_read(spark, root, "purchases")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def count_by_expr(spark: SparkSession, root: str) -> DataFrame:
    """``sku, n``: purchases per product code found in the purchase text."""
    p = _read(spark, root, "purchases").select(sku_of(F.col("value")).alias("sku"))
    return p.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))


def aggregate_by_key(spark: SparkSession, root: str) -> DataFrame:
    """``key, n, amount, last`` folded per user."""
    return J.usable_facts(_read(spark, root, "purchases")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount_of(F.col("value"))).alias("amount"),
        F.max_by("value", "seq").alias("last"),
    )


# Reference SQL (DuckDB) for the batch results above.

_LIVE_CTE = """
WITH latest AS (
  SELECT key, arg_max_null(value, seq) AS value, max(seq) AS seq FROM profile_updates WHERE key IS NOT NULL GROUP BY key
), live AS (SELECT * FROM latest WHERE value IS NOT NULL)
"""


def _tier_sql(col: str) -> str:
    return (f"CASE WHEN strpos({col}, 'tier=') > 0 THEN "
            f"lower(trim(split_part(substr({col}, strpos({col}, 'tier=') + 5), ';', 1))) END")


def _amount_sql(col: str) -> str:
    return (f"coalesce(CASE WHEN strpos({col}, 'amount=') > 0 THEN "
            f"try_cast(split_part(substr({col}, strpos({col}, 'amount=') + 7), ';', 1) AS DOUBLE) END, 0.0)")


def _joined_sql(fact: str, info: str) -> str:
    return (f"CASE WHEN {info} IS NULL THEN 'Purchase=' || {fact} || ',UserInfo=null' "
            f"ELSE 'Purchase=' || {fact} || ',UserInfo=[' || {info} || ']' END")


SOURCE_TABLE_SQL = _LIVE_CTE + "SELECT key, value, seq FROM live"

PROFILE_TIER_COUNTS_SQL = _LIVE_CTE + f"""
, named AS (SELECT DISTINCT {_tier_sql('value')} AS tier FROM profile_updates WHERE value IS NOT NULL)
, cnt AS (SELECT {_tier_sql('value')} AS tier, count(*) AS n FROM live GROUP BY ALL)
SELECT named.tier, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM named LEFT JOIN cnt ON named.tier IS NOT DISTINCT FROM cnt.tier"""

JOIN_LOOKUP_INNER_SQL = _LIVE_CTE + f"""
SELECT p.seq, p.key, p.value AS purchase, live.value AS profile, {_joined_sql('p.value', 'live.value')} AS joined
FROM purchases p JOIN live ON p.key = live.key WHERE p.value IS NOT NULL"""

JOIN_LOOKUP_LEFT_SQL = _LIVE_CTE + f"""
SELECT p.seq, p.key, p.value AS purchase, live.value AS profile, {_joined_sql('p.value', 'live.value')} AS joined
FROM purchases p LEFT JOIN live ON p.key = live.key WHERE p.key IS NOT NULL AND p.value IS NOT NULL"""

_ASOF_CTE = """
WITH f AS (SELECT seq, key, ts, value FROM purchases WHERE key IS NOT NULL AND value IS NOT NULL),
pr AS (SELECT key, ts, seq, value FROM profile_updates WHERE key IS NOT NULL),
m AS (
  SELECT f.seq, f.key, f.value AS purchase,
         (SELECT arg_max_null(pr.value, (epoch_us(pr.ts), pr.seq)) FROM pr WHERE pr.key = f.key AND pr.ts <= f.ts)
           AS profile
  FROM f
)
"""

JOIN_ASOF_INNER_SQL = _ASOF_CTE + f"""
SELECT seq, key, purchase, profile, {_joined_sql('purchase', 'profile')} AS joined FROM m WHERE profile IS NOT NULL"""

JOIN_ASOF_LEFT_SQL = _ASOF_CTE + f"""
SELECT seq, key, purchase, profile, {_joined_sql('purchase', 'profile')} AS joined FROM m"""

ENRICHED_PURCHASE_BY_TIER_SQL = _ASOF_CTE + f"""
SELECT {_tier_sql('profile')} AS tier, count(*) AS purchases, sum({_amount_sql('purchase')}) AS amount
FROM m GROUP BY ALL"""

COUNT_BY_KEY_SQL = """
SELECT key, count(*) AS n FROM purchases WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key"""

COUNT_BY_EXPR_SQL = """
SELECT split_part(substr(value, strpos(value, 'sku=') + 4), ';', 1) AS sku, count(*) AS n
FROM purchases WHERE strpos(value, 'sku=') > 0 GROUP BY ALL"""

AGGREGATE_BY_KEY_SQL = f"""
SELECT key, count(*) AS n, sum({_amount_sql('value')}) AS amount, arg_max(value, seq) AS last
FROM purchases WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key"""

ENRICHMENT_HITS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', p.ts) AS DATE) AS day, count(profile) AS hits, count(*) - count(profile) AS misses
FROM ({JOIN_ASOF_LEFT_SQL}) JOIN (SELECT DISTINCT seq, ts FROM purchases) p USING (seq) GROUP BY day"""
