"""The bucketed running scan equals one unbucketed window, whatever the skew."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, range_bucket_splits, running

def aggs():
    return [
        Running("c", "count", F.lit(1)),
        Running("s", "sum", F.col("v")),
        Running("mx", "max", F.col("v")),
        Running("mn", "min", F.col("v")),
        Running("l", "last", F.col("v")),
    ]


def _rows(seed, n):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(rnd.choice(keys), i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(-9, 9)])) for i in range(n)]


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), inclusive=st.booleans(), rows=st.sampled_from([7, 31, 113]))
def test_bucketed_equals_single_window(spark, seed, inclusive, rows):
    df = spark.createDataFrame(_rows(seed, 400), "k string, seq long, v long")
    many = running(df, ["k"], ["seq"], aggs(), inclusive=inclusive, bucket_rows=rows).orderBy("seq").collect()
    one = running(df, ["k"], ["seq"], aggs(), inclusive=inclusive, splits=[]).orderBy("seq").collect()
    assert many == one


def test_split_count_grows_with_rows(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq")
    assert range_bucket_splits(df, "seq", bucket_rows=5000) == []
    assert 8 <= len(range_bucket_splits(df, "seq", bucket_rows=100)) <= 9


def test_last_value_carries_across_ranges_without_values(spark):
    # values only on a few rows, so most (key, range) slices have none of their own
    rows = [("k", i, i if i % 97 == 0 else None) for i in range(600)] + [("j", i, None) for i in range(0, 600, 7)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    last = [Running("l", "last", F.col("v"))]
    many = running(df, ["k"], ["seq"], last, bucket_rows=50).orderBy("k", "seq").collect()
    one = running(df, ["k"], ["seq"], last, splits=[]).orderBy("k", "seq").collect()
    assert many == one
