"""Whole-table properties that tie the jobs to each other."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import bank, feeds, profiles, text, votes


@pytest.fixture(scope="module")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_colour_counts_sum_to_users_with_a_vote(spark, sf):
    total = votes.favourite_colour(spark, sf).agg(F.sum("n")).first()[0]
    assert total == votes.parse_votes(spark, sf).select("user").distinct().count()


def test_colour_changelog_ends_at_current_counts(spark, sf):
    trail = votes.latest_value_changelog(spark, sf).groupBy("colour").agg(F.max_by("n", F.struct("seq", "step")).alias("n"))
    assert sorted(map(tuple, trail.collect())) == sorted(map(tuple, votes.favourite_colour(spark, sf).collect()))


def test_tier_counts_sum_to_live_profiles(spark, sf):
    total = profiles.profile_tier_counts(spark, sf).agg(F.sum("n")).first()[0]
    assert total == profiles.source_table(spark, sf).count()


def test_balance_changelog_ends_at_balances(spark, sf):
    last = bank.bank_balance_changelog(spark, sf).groupBy("key").agg(
        F.max_by(F.struct("count", "balance", "time"), "seq").alias("s")).select("key", "s.*")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, bank.bank_balance(spark, sf).collect()))


def test_word_changelog_ends_at_counts(spark, sf):
    last = text.count_changelog(spark, sf).groupBy("word").agg(F.max("n").alias("n"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, text.word_count(spark, sf).collect()))


def test_hopping_counts_are_five_per_line(spark, sf):
    kept = feeds.timed(spark, sf, "invoice_feed").where(
        ~F.coalesce(F.col("stream_time") >= F.col("event_time") + F.expr("INTERVAL 24 HOURS"), F.lit(False))).count()
    assert feeds.window_hopping(spark, sf).agg(F.sum("n")).first()[0] == 5 * kept


def test_enrichment_hits_and_misses_cover_usable_purchases(spark, sf):
    left = profiles.join_asof_left(spark, sf)
    hits = profiles.join_asof_inner(spark, sf).count()
    assert left.where(F.col("profile").isNotNull()).count() == hits
    assert left.count() == profiles.count_by_key(spark, sf).agg(F.sum("n")).first()[0]
