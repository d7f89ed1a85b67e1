"""Shards of near equal size by sampled splitters.

Rows have keys that put copies next to each other, in an otherwise random
order. Keys drawn with a chance that follows a row's size give quantiles of
the sizes, and these split the keys into ranges. A range that turns out too
full is split again by a denser sample. The ranges, many for each shard, are
dealt to the shards: the largest first, each to the shard with most room.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import free_name, stored
from rivulet.operators.scan import with_range_bucket

#: A key has 32 bits of its group's hash and 20 of its row's, so that it fits a double.
ROW_BITS = 20
#: Ranges for each shard, more if a range would have more rows than this on average.
RANGES, RANGE_ROWS = 64, 500_000
#: A group of more than so many ranges is split.
WHOLE_GROUP = 8
#: Keys drawn for each range.
DRAWN = 16


def sort_key(group: Column, row: Column) -> Column:
    """Rows of a group have neighbouring keys."""
    return F.shiftleft(F.pmod(F.xxhash64(group), F.lit(1 << 32)), ROW_BITS) + F.pmod(F.xxhash64(row, F.lit("row")), F.lit(1 << ROW_BITS))


def around_groups(splits: np.ndarray) -> np.ndarray:
    """Splits within a group move to its start and end, unless the group holds
    more than ``WHOLE_GROUP`` ranges: then it is split."""
    groups, of, within = np.unique(splits >> ROW_BITS, return_inverse=True, return_counts=True)
    ends = groups[within > 1] + 1
    return np.unique(np.r_[splits[within[of] > WHOLE_GROUP], groups << ROW_BITS, ends << ROW_BITS])


def sampled_splitters(keyed: DataFrame, ranges: int) -> np.ndarray:
    """Ascending keys that split ``keyed(id, key, weight)``, whose weights add up
    to 1, into ranges of twice the average weight at most, or of one group or row.

    What reaches this process is about ``DRAWN`` keys for each range."""
    chance = F.pmod(F.xxhash64("key", "id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    splits, rows, dense = np.zeros(0, np.int64), keyed, DRAWN
    while True:
        drawn = rows.select("key", F.floor(F.col("weight") * ranges * dense + chance).alias("times")).where("times > 0").toArrow()
        keys = np.repeat(drawn["key"].to_numpy(), drawn["times"].to_numpy())
        keys.sort()
        more = around_groups(np.union1d(splits, keys[dense::dense]))
        if np.array_equal(more, splits):
            return splits
        splits = more
        placed = with_range_bucket(keyed, "key", splits.tolist(), "range")
        one_group = F.shiftright(F.min("key"), ROW_BITS) == F.shiftright(F.max("key"), ROW_BITS)
        most = F.when(one_group, 2 * WHOLE_GROUP / ranges).otherwise(2 / ranges)
        full = placed.groupBy("range").agg((F.sum("weight") > most).alias("full"), (F.min("key") < F.max("key")).alias("many")).where("full and many").select("range")
        rows, dense = placed.join(full, "range", "left_semi"), dense * DRAWN


def dealt(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each range."""
    shard_of, room = np.zeros(len(sizes), np.int64), [(0, shard) for shard in range(shards)]
    for place in np.argsort(-sizes, kind="stable").tolist():
        filled, shard = heapq.heappop(room)
        shard_of[place] = shard
        heapq.heappush(room, (filled + int(sizes[place]), shard))
    return shard_of


def with_places(docs: DataFrame, size: Column, group: Column, shards: int = 24, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``place``: ``size``, ``shard`` (from 0) and
    ``slot``, a row's number from 0 within its shard.

    Shards have near equal sizes. Rows with an equal ``group`` are neighbours in
    one shard, unless they are more than an eighth of it; null is a group of its
    own. ``size`` must not be negative, and null counts as 0. Repeated rows and
    rows without an id are placed like others; equal ones may swap their slots
    when the work is repeated. An empty table gives an empty one. If ``docs`` has
    a column ``place``, the new one is called ``place_1`` and so on.
    """
    spark, name = docs.sparkSession, free_name(docs, "place")
    size, key = F.coalesce(size, F.lit(0)).cast("long"), sort_key(group, F.col(id_column))
    sized = stored(docs.select(F.col(id_column).alias("id"), size.alias("size"), key.alias("key")), "sized-keys")
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Half the weight goes by size and half by row, so that no range has too many small rows.
    weight = (F.col("size") / max(total, 1) + 1 / max(rows, 1)) / (2 if total else 1)
    ranges = max(RANGES * shards, -(-rows // RANGE_ROWS))
    splits = sampled_splitters(sized.withColumn("weight", weight), ranges).tolist()

    found = with_range_bucket(sized, "key", splits, "range").groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toArrow()
    found = found.sort_by("range")
    shard_of, count = dealt(found["size"].to_numpy(), shards), found["rows"].to_numpy()
    before = np.zeros(len(count), np.int64)
    for shard in range(shards):
        mine = shard_of == shard
        before[mine] = np.cumsum(count[mine]) - count[mine]
    plan = spark.createDataFrame(pa.table({"range": found["range"], "shard": pa.array(shard_of, pa.int32()), "before": pa.array(before, pa.int64())}))

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_column).alias("id"), size.alias("size"), key.alias("key"))
    placed = with_range_bucket(whole, "key", splits, "range").join(F.broadcast(plan), "range")  # one row for each range
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("key", "id", "size")) - 1
    return placed.withColumn("slot", F.col("before") + in_range).select("row.*", F.struct("size", "shard", "slot").alias(name))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write what :func:`with_places` returned to ``path``, a folder ``shard=N``
    for each shard, rows in the order of their slots within each file."""
    place, own = F.col(placed.columns[-1]), placed.columns[:-1]
    named = placed.select(*own, place["slot"].alias("slot"), place["shard"].alias("shard"))
    named.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
