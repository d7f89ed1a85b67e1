"""Intermediate tables in the shared folder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

#: Size of the bitmaps that stand for a set of ids (8 MB each).
BITMAP_BITS = 1 << 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    what follows reads only the columns it needs and a lost executor never
    repeats the work behind it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name_1`` and so on if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    names = (f"{name}_{i}" if i else name for i in range(len(taken) + 1))
    return next(n for n in names if n.lower() not in taken)


class Among:
    """Tells which rows may have one of the ids in ``ids(id)`` before any row
    is moved: true for all that have one and for few others.

    A bitmap of fixed size goes to all executors. With more ids than it has
    bits it lets most rows through, so an exact join must follow.
    """

    def __init__(self, ids: DataFrame):
        at, bit = F.floor(self.place(F.col("id")) / 64).cast("int"), (self.place(F.col("id")) % 64).cast("int")
        marked = ids.select(at.alias("at"), bit.alias("bit")).groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
        bitmap[marked["at"].to_numpy()] = marked["bits"].to_numpy()
        self.bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    @staticmethod
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS))

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.bitmap.value[places >> 6] >> (places & 63) & 1 == 1

    def column(self, column: Column) -> Column:
        """The same test as a boolean column."""

        @F.pandas_udf("boolean")
        def is_marked(places: pd.Series) -> pd.Series:
            return pd.Series(self.at(places.to_numpy()))

        return is_marked(self.place(column))
