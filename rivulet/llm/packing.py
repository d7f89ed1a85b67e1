"""Best-fit packing of texts into training sequences, with conflicts.

Open bins are ordered by the room they have left. A text goes to the fullest
bin that has room and no conflict: each bin carries one bitmap of the sources
and one of the duplicate clusters in it, and the search moves on to the next
roomier bin until both allow the text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

#: Pieces that are packed together in one task.
SHARD_PIECES = 10_000


class Bins:
    def __init__(self, capacity: int, most: list[int]):
        """``most`` has the texts of each source that a bin may hold."""
        self.capacity, at = capacity, [0, *accumulate(most)]
        self.slots = [((1 << n) - 1) << begin for n, begin in zip(most, at)]
        self.open: list[tuple[int, int]] = []  # room left and number of each bin, in order
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def put(self, size: int, source: int, cluster: int) -> int:
        """The bin that takes a text. A source has some bits in a bin's bitmap,
        and a text takes the first that is free."""
        slots = self.slots[source]
        at = bisect_left(self.open, (size, -1))
        while at < len(self.open):
            chosen = self.open[at][1]
            if not self.clusters[chosen] & cluster and self.sources[chosen] & slots != slots:
                room = self.open.pop(at)[0]
                break
            at += 1
        else:
            chosen, room = len(self.sources), self.capacity
            self.sources.append(0)
            self.clusters.append(0)
        free = slots & ~self.sources[chosen]
        self.sources[chosen] |= free & -free
        self.clusters[chosen] |= cluster
        if room > size:
            insort(self.open, (room - size, chosen))
        return chosen


def pack_shard(pieces: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Adds ``bin`` to the pieces of one shard, the largest first.

    The larger a source's share of all text, the less others can fill the bins
    that it may not enter, and the more of its texts a bin may hold."""
    pieces = pieces.sort_values(["size", "id", "piece"], ascending=[False, True, True], ignore_index=True)
    sources = pd.factorize(pieces["source"], use_na_sentinel=False)[0]
    copies = pieces.groupby("cluster", dropna=False)["cluster"].transform("size")
    repeated = pd.Series(0, index=pieces.index)
    repeated[copies > 1] = pd.factorize(pieces["cluster"][copies > 1])[0] + 1  # others conflict with nothing
    others = 1 - np.bincount(sources, pieces["size"]) / pieces["size"].sum()
    bins = Bins(capacity, np.minimum(np.ceil(per_source / np.maximum(others, 1e-3) ** 2), np.bincount(sources)).astype(int).tolist())
    pieces["bin"] = [bins.put(size, source, 1 << cluster - 1 if cluster else 0)
                     for size, source, cluster in zip(pieces["size"].tolist(), sources.tolist(), repeated.tolist())]
    return pieces[["id", "piece", "size", "shard", "bin"]]


def packed(docs: DataFrame, size: Column, cluster: Column, capacity: int = 4096, per_source: int = 8, id_column: str = "doc_id",
           source_column: str = "source") -> DataFrame:
    """``(id, piece, size, shard, bin)``: in which training sequence each piece
    of each text goes. ``shard`` and ``bin`` together name a sequence.

    ``size`` is a text's length in the unit of ``capacity``. A longer text is
    cut into full pieces, each a sequence of its own, and a last one. Texts
    with an equal ``cluster`` never share a sequence, and at most
    ``per_source / others ** 2`` texts of a source do, where ``others`` is the
    share of text from other sources. A null or empty text (size 0 or null)
    needs no room and gets no row. Repeated rows are packed like others, in
    sequences of their own if their cluster is equal. Rows are dealt to shards
    of a bounded size regardless of key, so no source or cluster gathers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                       size.cast("long").alias("length"), cluster.cast("long").alias("cluster")).where("length > 0")
    last = F.ceil(F.col("length") / capacity).cast("int") - 1
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "size", F.least(F.lit(capacity), F.col("length") - F.col("piece") * capacity).cast("long"))
    pieces = stored(pieces.withColumn("dealt", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod("dealt", F.lit(shards)).cast("int")).drop("dealt", "length")
    return dealt.groupBy("shard").applyInPandas(lambda rows: pack_shard(rows, capacity, per_source),
                                                "id long, piece int, size long, shard int, bin int")
