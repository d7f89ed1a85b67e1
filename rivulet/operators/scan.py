"""Running aggregates in a log's order without a serial task per key.

Many keyed-log questions are prefix questions: the running count of a word,
an account's balance after each deposit, the highest event time seen so far
in a source partition, the profile in force when a purchase arrived. The
direct form, a window ``partitionBy(key).orderBy(seq)``, sends each key to a
single task, so one hot key (or a source with few partitions) serialises
the whole job.

:func:`running` splits the order into global range buckets of about
``bucket_rows`` rows each, using approximate quantiles of the order column.
Each (key, bucket) slice is scanned by an ordinary window, every slice is
summarised by a partial aggregate, an exclusive prefix over the per-bucket
summaries gives each slice its starting value, and one equi-join adds it back.
No task holds more than one bucket of one key, whatever the skew, and the
summary table has at most one row per (key, bucket).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS_CONF = "spark.rivulet.scan.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000
BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is count, sum, max, min or last
    (the last non-null value in order)."""

    name: str
    kind: str
    column: Column

    def __post_init__(self):
        if self.kind not in ("count", "sum", "max", "min", "last"):
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def bucket_rows_setting(df: DataFrame, bucket_rows: int | None = None) -> int:
    if bucket_rows:
        return int(bucket_rows)
    return int(df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))


def range_bucket_splits(df: DataFrame, order_col: str, bucket_rows: int | None = None) -> list[float]:
    """Split points that cut ``order_col`` into ranges of about ``bucket_rows``
    rows. Returns an empty list when the data fits one bucket. The number of
    split points grows with the data divided by ``bucket_rows``, so the list
    stays small (about 500k points at a trillion rows)."""
    rows = bucket_rows_setting(df, bucket_rows)
    values = df.select(F.col(order_col).cast("double").alias("_o")).where(F.col("_o").isNotNull())
    n = values.count()
    k = math.ceil(n / rows) if n else 0
    if k <= 1:
        return []
    probs = [i / k for i in range(1, k)]
    # A rank error of a quarter bucket keeps buckets even; beyond a million
    # buckets a coarser sketch is enough, since uneven buckets stay bounded.
    splits = values.approxQuantile("_o", probs, max(1.0 / (4 * k), 1e-6))
    return sorted({s for s in splits if s is not None and not math.isnan(s)})


def with_range_bucket(df: DataFrame, order_col: str, splits: list[float], out: str = BUCKET) -> DataFrame:
    """Add ``out``: the index of the range of ``order_col`` (monotone in it)."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = "_scan_order_d"
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=tmp, outputCol=out, handleInvalid="keep"
    )
    bucketed = bucketizer.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def _over(kind: str, col: Column, w) -> Column:
    if kind == "count":
        return F.count(col).over(w)
    if kind == "sum":
        return F.sum(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    return F.last(col, ignorenulls=True).over(w)


def _summary(kind: str, col: Column, order: list[Column]) -> Column:
    if kind == "count":
        return F.count(col)
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    return F.max_by(col, F.when(col.isNotNull(), F.struct(*order)))


def _prefix(kind: str, col: Column, w) -> Column:
    if kind in ("count", "sum"):
        return F.sum(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    return F.last(col, ignorenulls=True).over(w)


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind in ("count", "sum"):
        return (
            F.when(before.isNull(), within)
            .when(within.isNull(), before)
            .otherwise(before + within)
        )
    if kind == "max":
        return F.greatest(before, within)
    if kind == "min":
        return F.least(before, within)
    return F.coalesce(within, before)


def _continued(rows: DataFrame, keys: list[str], aggs: list[Running], carried: DataFrame, how: str = "left") -> DataFrame:
    """Combine each row's aggregates with those carried for its key."""
    before = carried.select(*[F.col(k).alias(f"_scan_k_{k}") for k in keys], *[F.col(a.name).alias(f"_scan_b_{a.name}") for a in aggs])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_scan_k_{k}"))
    joined = rows.join(before, cond, how)
    own = [F.col(c) for c in rows.columns if c not in {a.name for a in aggs}]
    return joined.select(*own, *[_combine(a.kind, F.col(f"_scan_b_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs])


def carried_on(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running], carried: DataFrame) -> DataFrame:
    """``keys`` and one column per aggregate: where :func:`running` ends for each
    key of ``df``, for the rows that come later to start from."""
    ends = df.groupBy(*keys).agg(*[_summary(a.kind, a.column, [F.col(c) for c in order]).alias(a.name) for a in aggs])
    return _continued(ends, keys, aggs, carried)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Running],
    *,
    inclusive: bool = True,
    splits: list[float] | None = None,
    bucket_rows: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add one column per :class:`Running` aggregate, computed per ``keys`` in
    ``order`` (lexicographic; the first column must be numeric or a timestamp
    and decides the buckets). ``inclusive=False`` gives the value over the
    rows strictly before each row.

    ``splits`` may be passed in (from :func:`range_bucket_splits` over a
    cheaper source such as the raw table's ``seq`` column); otherwise they are
    computed from ``df``, which costs a count and, above one bucket, a
    quantile pass.

    ``carried`` holds what earlier rows than those of ``df`` amount to, as
    :func:`carried_on` returns it: ``keys`` and one column per aggregate.
    """
    if carried is not None:
        return _continued(running(df, keys, order, aggs, inclusive=inclusive, splits=splits, bucket_rows=bucket_rows), keys, aggs, carried)
    if splits is None:
        splits = range_bucket_splits(df, order[0], bucket_rows)
    frame_end = Window.currentRow if inclusive else -1
    order_cols = [F.col(c) for c in order]

    # Evaluate the aggregate inputs once, as plain columns.
    staged = df
    inputs = {}
    for i, a in enumerate(aggs):
        name = f"_scan_in{i}"
        staged = staged.withColumn(name, a.column)
        inputs[a.name] = F.col(name)

    if not splits:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
        out = staged
        for a in aggs:
            out = out.withColumn(a.name, _over(a.kind, inputs[a.name], w))
        return out.drop(*[f"_scan_in{i}" for i in range(len(aggs))])

    # The windows shuffle whole rows by (keys, bucket); the summaries read only
    # the key, bucket and input columns and aggregate partially before their
    # own, much smaller shuffle.
    staged = with_range_bucket(staged, order[0], splits)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    rows = staged
    for a in aggs:
        rows = rows.withColumn(f"_scan_w_{a.name}", _over(a.kind, inputs[a.name], w_in))

    # Every (keys, bucket) slice needs a summary row, even one whose inputs
    # are all null, so that the slice finds its starting value in the join.
    summaries = staged.groupBy(*keys, BUCKET).agg(
        *[_summary(a.kind, inputs[a.name], order_cols).alias(f"_scan_s_{a.name}") for a in aggs]
    )
    w_b = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summaries.select(
        *[F.col(k).alias(f"_scan_k_{k}") for k in keys],
        F.col(BUCKET).alias("_scan_kb"),
        *[_prefix(a.kind, F.col(f"_scan_s_{a.name}"), w_b).alias(f"_scan_b_{a.name}") for a in aggs],
    )
    cond = F.col(BUCKET) == F.col("_scan_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_scan_k_{k}"))
    joined = rows.join(offsets, cond, "left")
    for a in aggs:
        joined = joined.withColumn(
            a.name, _combine(a.kind, F.col(f"_scan_b_{a.name}"), F.col(f"_scan_w_{a.name}"))
        )
    drop = [BUCKET, "_scan_kb", *[f"_scan_k_{k}" for k in keys]]
    for i, a in enumerate(aggs):
        drop += [f"_scan_in{i}", f"_scan_w_{a.name}", f"_scan_b_{a.name}"]
    return joined.drop(*drop)
