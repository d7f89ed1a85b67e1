"""Quality rules: texts whose make-up is far from that of their peers.

Four rates describe each text. For each language, and for each source within
it, the centre and covariance of the three quarters of the texts that lie
closest together are estimated (minimum covariance determinant), and texts far
from the centre by Mahalanobis distance are rejected. Junk can't shift the
estimates as long as it is less than a quarter of a group.

The fewer texts a source has in a language, the more its estimates lean on
those of the whole language, and the spread of a rare language leans on that
of all: there is no size at which a group begins to be judged differently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import free_name, stored
from rivulet.llm.text_stats import with_text_counts

#: Rates are over so many words more than a text has, so that a short text isn't judged by a few words.
EXTRA_WORDS = 20
#: Spread that is normal for each rate (log of word length; symbols, echoed and repeated words per word), in thousandths.
LEAST_SPREAD = (40, 60, 25, 60)
#: Share of a group that the estimates rest on, and what its covariance is multiplied by for four normal variables.
COVERED, CONSISTENCY = 0.75, 1.486
#: Concentration steps after the start from medians.
STEPS = 3
#: The wider group counts like so many texts of the smaller one.
WIDER_TEXTS = 200
#: Squared distance beyond which a text is rejected; a normal variable is beyond it once in two hundred thousand texts.
LARGEST_DISTANCE = 30.0
#: Estimates of at most so many groups (some 200 bytes each) are sent to all executors.
BROADCAST_GROUPS = 200_000


def rates(counts: str) -> list[Column]:
    """The rates in thousandths, as whole numbers: sums of them are exact, so
    estimates don't depend on the order of rows."""
    words = F.col(f"{counts}.n_words") + EXTRA_WORDS
    length = F.log((F.col(f"{counts}.word_chars") + 5 * EXTRA_WORDS) / words)
    each = [length, *(F.col(f"{counts}.{c}") / words for c in ("n_symbols", "n_echo_words", "n_repeat_words"))]
    return [F.round(1000 * rate).cast("long") for rate in each]


def squared_distance(centre: str = "centre", precision: str = "precision") -> Column:
    n = len(LEAST_SPREAD)
    off = [F.col(f"r{i}") - F.col(centre)[i] for i in range(n)]
    terms = [off[i] * off[j] * F.col(precision)[i * n + j] for i in range(n) for j in range(n)]
    return sum(terms[1:], terms[0])


def sent_if_few(df: DataFrame, groups: int) -> DataFrame:
    """``df``, with a row for each of ``groups``, to all executors if it is small: then no group has to meet in one task."""
    return F.broadcast(df) if groups <= BROADCAST_GROUPS else df


def inverse(covariance: str) -> Column:
    n = len(LEAST_SPREAD)

    @F.pandas_udf("array<double>")
    def inverted(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.linalg.inv(np.array(rows.tolist(), float).reshape(len(rows), n, n)).reshape(len(rows), n * n)))

    return inverted(covariance)


def robust_estimates(rated: DataFrame) -> DataFrame:
    """``(peers, texts, centre, covariance)`` for each value of ``peers`` in
    ``rated(peers, r0, r1, ...)``."""
    n = len(LEAST_SPREAD)
    least = [float(LEAST_SPREAD[i] ** 2 if i == j else 0) for i in range(n) for j in range(n)]
    estimates = rated.groupBy("peers").agg(F.array(*(F.percentile(f"r{i}", F.lit(0.5)) for i in range(n))).alias("centre")).withColumn(
        "covariance", F.array(*map(F.lit, least)))
    for _ in range(STEPS):
        known = stored(estimates.select("peers", "centre", inverse("covariance").alias("precision")), "estimates")
        groups = known.count()
        placed = rated.join(sent_if_few(known, groups), "peers").withColumn("off", F.ceil(16 * F.log1p(squared_distance())))
        most = placed.groupBy("peers").agg(F.percentile("off", F.lit(COVERED)).alias("most"), F.count("*").alias("texts"))
        means = [(F.sum(f"r{i}") / F.count("*")).alias(f"c{i}") for i in range(n)]  # of exact sums, whatever the order
        products = [(F.sum(F.col(f"r{i}") * F.col(f"r{j}")) / F.count("*")).alias(f"p{i * n + j}") for i in range(n) for j in range(n)]
        inside = placed.join(sent_if_few(most, groups), "peers").where("off <= most").groupBy("peers").agg(F.first("texts").alias("texts"), *means, *products)
        covariance = [CONSISTENCY * (F.col(f"p{i * n + j}") - F.col(f"c{i}") * F.col(f"c{j}")) + least[i * n + j] for i in range(n) for j in range(n)]
        estimates = inside.select("peers", "texts", F.array(*(f"c{i}" for i in range(n))).alias("centre"), F.array(*covariance).alias("covariance"))
    return stored(estimates, "estimates")


def leaning(own: Column, wider: Column, texts: Column) -> Column:
    """``own`` (an array) between itself and ``wider``, by its number of texts."""
    return F.zip_with(own, wider, lambda a, b: (texts * a + WIDER_TEXTS * b) / (texts + WIDER_TEXTS))


def peer_estimates(rated: DataFrame) -> DataFrame:
    """``(group, centre, precision)`` for each ``group`` of ``rated(language, group,
    r0, r1, ...)``."""
    own_rates = [f"r{i}" for i in range(len(LEAST_SPREAD))]
    both = rated.select(F.explode(F.array("language", "group")).alias("peers"), *own_rates)
    estimates = robust_estimates(both)
    of_group = rated.select("language", "group").distinct().join(estimates.withColumnRenamed("peers", "group"), "group")
    of_language = estimates.join(rated.select(F.col("language").alias("peers")).distinct(), "peers").select(
        F.col("peers").alias("language"), *(F.col(c).alias(f"wider_{c}") for c in ("texts", "centre", "covariance")))
    usual = of_language.agg(*(F.sum(F.col("wider_texts") * F.col("wider_covariance")[i]) / F.sum("wider_texts") for i in range(len(own_rates) ** 2))).first()
    of_language = of_language.withColumn("wider_covariance", leaning(
        F.col("wider_covariance"), F.array(*(F.lit(v).cast("double") for v in usual)), F.col("wider_texts")))
    joined = of_group.join(of_language, "language").select(
        "group", leaning(F.col("centre"), F.col("wider_centre"), F.col("texts")).alias("centre"),
        leaning(F.col("covariance"), F.col("wider_covariance"), F.col("texts")).alias("covariance"))
    return stored(joined.select("group", "centre", inverse("covariance").alias("precision")), "peer-estimates")


def with_quality(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                 least_words: int = 10, most_repeated_percent: int = 20) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts of
    :func:`~rivulet.llm.text_stats.with_text_counts`, ``base_failed`` (too few
    words, or too many of them in repeated windows), ``distance`` (squared,
    from the text's peers) and ``kept``.

    Null and empty texts have no words and fail. Null languages and sources
    form groups like any other value. Texts that fail the base rules don't
    enter the estimates.
    If ``docs`` has a column ``quality``, the new one is called ``quality_1``
    and so on.
    """
    name = free_name(docs, "quality")
    counted = stored(with_text_counts(docs, text_column, name), "text-counts")
    failed = (F.col(f"{name}.n_words") < least_words) | (
        100 * F.col(f"{name}.n_repeat_words") > most_repeated_percent * F.col(f"{name}.n_words"))
    lang, source = F.col(lang_column).cast("string").alias("lang"), F.col(source_column).cast("string").alias("source")
    group = F.to_json(F.struct(lang, source, F.lit(True).alias("one_source")))
    rated = stored(counted.where(~failed).select(F.to_json(F.struct(lang)).alias("language"), group.alias("group"),
                                                 *(r.alias(f"r{i}") for i, r in enumerate(rates(name)))), "text-rates")
    estimates = peer_estimates(rated)
    estimates = sent_if_few(estimates, estimates.count())

    judged = counted.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(name).alias("counts"), group.alias("group"), failed.alias("base_failed"),
        *(r.alias(f"r{i}") for i, r in enumerate(rates(name)))).join(estimates, "group", "left")
    distance = squared_distance()
    kept = ~F.col("base_failed") & (distance <= LARGEST_DISTANCE)
    return judged.select("row.*", F.struct("counts.*", "base_failed", distance.alias("distance"), kept.alias("kept")).alias(name))
