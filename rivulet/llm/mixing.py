"""Mixing sources to target weights by hash thresholds.

Every document has a hash. A source that gives a part of its words gives the
documents below a threshold, found from histograms of words by hash bucket:
the bucket in which the budget ends is cut into finer buckets until it holds
one document. Nothing is sorted, and a larger budget takes a superset of what
a smaller one takes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import free_name, stored

HASH_BITS = 60
LEVEL_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_repeats: float) -> list[float]:
    """Split ``share`` of all sizes by weight. No target exceeds
    ``most_repeats`` times its size; what is cut off goes to the others."""
    targets, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    budget = share * sum(sizes)
    while free:
        unit = budget / sum(weights[i] for i in free) if any(weights[i] for i in free) else 0
        full = [i for i in free if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
        budget -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return targets


def thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the hash below which its documents' sizes add up to
    about its budget. ``sized`` has ``source``, ``size`` and ``hash``; what
    reaches this process is one row for each source and level."""
    spark, found = sized.sparkSession, {source: 0 for source in budgets}
    left = {source: budget for source, budget in budgets.items() if budget > 0}
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        if not left:
            break
        unit = 1 << (HASH_BITS - level * LEVEL_BITS)
        open_sources = spark.createDataFrame(pa.table({
            "of": pa.array(left, pa.string()), "low": pa.array([found[s] for s in left], pa.int64()),
            "budget": pa.array(left.values(), pa.float64())}))
        inside = sized.join(open_sources, F.col("source").eqNullSafe(F.col("of"))).where(
            (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + unit * (1 << LEVEL_BITS)))
        buckets = inside.groupBy("of", "budget", F.shiftright("hash", HASH_BITS - level * LEVEL_BITS).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("documents"))
        upto = Window.partitionBy("of").orderBy("bucket")  # at most 1,024 buckets for each source
        ends = buckets.withColumn("upto", F.sum("size").over(upto)).where("upto > budget").groupBy("of").agg(
            F.min_by(F.struct("bucket", "size", "upto", "documents"), "bucket").alias("end"))
        last = {row["of"]: row["end"] for row in ends.collect()}
        for source in list(left):
            if source not in last:  # the budget is the whole source
                found[source], left[source] = 1 << HASH_BITS, 0
                del left[source]
                continue
            end = last[source]
            found[source] = end["bucket"] * unit
            left[source] -= end["upto"] - end["size"]
            if end["documents"] == 1 or level * LEVEL_BITS == HASH_BITS:
                if 2 * left[source] >= end["size"]:
                    found[source] += unit
                del left[source]
    return found


def with_copies(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source) and ``copies`` (how often the mix
    takes the document).

    ``weights`` go to the sources in code point order, null last, repeating.
    The targets are ``share`` of all words, split by weight, and none is above
    ``most_repeats`` times its source. A target above a source's size takes
    the whole source so often and then a part. The same rows give the same
    mix. Documents without words have size 0 and come with every copy of their
    hash range; rows without an id, and rows that repeat one, are taken
    together. If ``docs`` has a column ``mix``, the new one is called
    ``mix_1`` and so on.
    """
    spark = docs.sparkSession
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - HASH_BITS)
    sized = stored(docs.select(F.col(source_column).cast("string").alias("source"), n_words(F.col(text_column)).alias("size"),
                               hashed.alias("hash")), "document-sizes")
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s))
    targets = dict(zip(sources, shared_targets([sizes[s] for s in sources],
                                               [weights[i % len(weights)] for i in range(len(sources))], share, most_repeats)))
    whole = {s: math.floor(targets[s] / sizes[s]) if sizes[s] else 0 for s in sources}
    limit = thresholds(sized, {s: targets[s] - whole[s] * sizes[s] for s in sources})
    plan = spark.createDataFrame(pa.table({
        "of": pa.array(sources, pa.string()), "size": pa.array([sizes[s] for s in sources], pa.int64()),
        "target": pa.array([targets[s] for s in sources], pa.float64()), "whole": pa.array([whole[s] for s in sources], pa.int64()),
        "limit": pa.array([limit[s] for s in sources], pa.int64())}))
    name = free_name(docs, "mix")
    joined = docs.join(plan.select(F.struct("*").alias(name)), F.col(source_column).cast("string").eqNullSafe(F.col(f"{name}.of")))
    mix = F.struct(n_words(F.col(text_column)).alias("size"), F.col(f"{name}.size").alias("source_size"), F.col(f"{name}.target"),
                   (F.col(f"{name}.whole") + (hashed < F.col(f"{name}.limit")).cast("long")).alias("copies"))
    return joined.withColumn(name, mix)


def mixed(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: each document as often as :func:`with_copies` takes it."""
    counted = with_copies(docs, weights, **options)
    copies = F.col(f"{counted.columns[-1]}.copies").cast("int")
    return counted.withColumn(counted.columns[-1], F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)
