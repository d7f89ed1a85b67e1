"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Each row has a digest. Within each source, the digests of three rows in a row
make one of the next level, until one is left, and those of all sources make
the root in the same way. A row's proof is the siblings on its path to the root.

Proofs are made for a block of rows at a time. The paths of its rows share most
nodes: a block lists the coordinates of those that it can't derive from its own
rows, each once, fetches them in one join, derives all nodes between, and then
writes out the proof of each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

ARITY = 3
#: Levels that one task builds: a block has 19,683 rows.
BLOCK_LEVELS = 9
#: Rows that are numbered in one task.
NUMBERED_ROWS = 100_000
TOP = "top"
NODES = "tree string, level int, position long, digest string, size long"


class Manifest(NamedTuple):
    """``leaves(tree, position, size, id, copy, leaf, top_position, top_size)`` and
    ``nodes(tree, level, position, digest, size)``; ``size`` is the number of
    nodes of the tree on that level, and the tree ``top`` has the root."""

    leaves: DataFrame
    nodes: DataFrame


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(column: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[str]) -> Column:
    return F.sha2(F.concat(*(field(F.col(f"`{c}`")) for c in columns)), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position`` from 0 within each ``group`` in ``order``, and
    ``size``, the group's rows. Both must not be null. A group may span many
    tasks: rows are cut into ranges, and each continues where the last ended."""
    tasks = max(1, -(-rows.count() // NUMBERED_ROWS))
    cut = stored(rows.repartitionByRange(tasks, group, *order).withColumn("range", F.spark_partition_id()), "ordered-rows")
    ranges = cut.groupBy(group, "range").agg(F.count("*").alias("rows"))  # few rows for each group
    of_group = Window.partitionBy(group)
    before = ranges.select(group, "range", F.sum("rows").over(of_group).alias("size"), (F.sum("rows").over(
        of_group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    in_range = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    placed = cut.withColumn("position", in_range).join(before, [group, "range"])
    return placed.withColumn("position", F.col("position") + F.col("before")).drop("range", "before")


def next_level(digests: list[str]) -> list[str]:
    return [digest("".join(digests[i:i + ARITY])) for i in range(0, len(digests), ARITY)]


def grown(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The next ``levels`` levels above a block of one level of a tree."""
    block = block.sort_values("position")
    tree, level, size = block["tree"].iloc[0], int(block["level"].iloc[0]), int(block["size"].iloc[0])
    first, digests, found = int(block["position"].iloc[0]), block["digest"].tolist(), []
    for _ in range(levels):
        if size == 1:
            break
        digests, first, size, level = next_level(digests), first // ARITY, -(-size // ARITY), level + 1
        found.append(pd.DataFrame({"tree": tree, "level": level, "position": first + np.arange(len(digests)), "digest": digests, "size": size}))
    return pd.concat(found)


def trees(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, position, digest, size)``,
    so many levels at a time."""
    level = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", "size")
    nodes, height, most = level, 0, leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        blocks = level.where("size > 1").withColumn("block", F.floor(F.col("position") / ARITY ** levels)).groupBy("tree", "block")
        above = stored(blocks.applyInPandas(lambda block: grown(block, levels), NODES), "tree-nodes")
        nodes, height, most = nodes.union(above), height + levels, -(-most // ARITY ** levels)
        level = above.where(F.col("level") == height)
    return nodes


def with_copy_number(rows: DataFrame) -> DataFrame:
    """Rows that repeat an id are told apart by the order of their digests."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("leaf")))


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
             source_column: str = "source", block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``.

    The rows of a source are in the order of their ids (then digests), and
    sources in that of their bytes; null comes first in both. Repeated rows and
    rows without an id are leaves like others. Columns that aren't named don't
    count. An empty table has no nodes.
    """
    source = F.col(source_column).cast("string")
    rows = docs.select(F.coalesce(F.concat(F.lit("="), source), F.lit("-")).alias("tree"), F.col(id_column).cast("long").alias("id"), row_digest(columns).alias("leaf"))
    rows = with_copy_number(rows).withColumn("order", F.coalesce("id", F.lit(-1 << 63)))
    leaves = stored(numbered(rows, "tree", ["order", "leaf"]), "leaves")
    own = stored(trees(leaves.select("tree", "position", F.col("leaf").alias("digest"), "size"), block_levels), "source-trees")
    ends = own.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stored(numbered(ends, "tree", ["source"]), "sources")
    top = trees(sources.select("tree", "position", "digest", "size"), block_levels)
    place = sources.select(F.col("source").alias("tree"), F.col("position").alias("top_position"), F.col("size").alias("top_size"))
    return Manifest(leaves.drop("order").join(place, "tree"), own.union(top))


def missing(known: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree with ``size`` leaves, the fewest nodes that, with
    the leaves at ``known``, give all that the proofs of these leaves need."""
    level = 0
    while size > 1:
        parents = np.unique(known // ARITY)
        runs = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(runs[runs < size], known)
        known, size, level = parents, -(-size // ARITY), level + 1


def wanted_nodes(block: pd.DataFrame) -> pd.DataFrame:
    tree, number = block["tree"].iloc[0], block["block"].iloc[0]
    of_tree = {tree: (np.unique(block["position"]), int(block["size"].iloc[0])), TOP: (block["top_position"].to_numpy()[:1], int(block["top_size"].iloc[0]))}
    found = [pd.DataFrame({"for_tree": tree, "block": number, "tree": name, "level": level, "position": places})
             for name, (known, size) in of_tree.items() for level, places in missing(known, size)]
    return pd.concat([pd.DataFrame(columns=["for_tree", "block", "tree", "level", "position"], dtype=object), *found])


class Paths:
    """The nodes of one tree that a block knows: some leaves, those it fetched,
    and what follows from them. ``above`` is the proof from the tree's end on."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int, above: str = ""):
        self.levels, self.siblings = [leaves], []
        while size > 1:
            known = self.levels[-1] | {place: value for (level, place), value in fetched.items() if level == len(self.siblings)}
            size_above, parents = -(-size // ARITY), {place // ARITY for place in self.levels[-1]}
            runs = {p: [known[i] for i in range(p * ARITY, min(size, (p + 1) * ARITY))] for p in parents}
            self.siblings.append(runs)
            self.levels.append({p: digest("".join(run)) for p, run in runs.items()})
            size = size_above
        (self.end,) = self.levels[-1].values()
        self.proofs = {0: above}
        for level in reversed(range(len(self.siblings))):
            self.proofs = {place: "".join(v for i, v in enumerate(self.siblings[level][place // ARITY]) if i != place % ARITY) + self.proofs[place // ARITY]
                           for place in self.levels[level]}

    def folded(self, place: int, value: str) -> str:
        """The tree's end if the leaf at ``place`` were ``value``."""
        for runs, known in zip(self.siblings, self.levels):
            if known[place] == value:
                return self.end
            run = list(runs[place // ARITY])
            run[place % ARITY] = value
            place, value = place // ARITY, digest("".join(run))
        return value


def expanded(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proof of each row of a block, and the root that its present digest leads to."""
    if block.empty:
        return pd.DataFrame(columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"], dtype=object)
    nodes = {True: {}, False: {}}
    for tree, level, place, value in zip(fetched["tree"], fetched["level"], fetched["position"], fetched["digest"]):
        nodes[tree == TOP][level, place] = value
    block, at = block.sort_values("position"), int(block["top_position"].iloc[0])
    leaves = dict(zip(block["position"].tolist(), block["leaf"].tolist()))
    end = Paths(leaves, nodes[False], int(block["size"].iloc[0])).end
    top = Paths({at: end}, nodes[True], int(block["top_size"].iloc[0]))
    paths = Paths(leaves, nodes[False], int(block["size"].iloc[0]), top.proofs[at])
    folded = [None if now is None else top.folded(at, paths.folded(place, now)) for place, now in zip(leaves, block["present"])]
    return pd.DataFrame({"id": block["id"], "leaf": block["leaf"], "subroot": end, "root": top.end,
                         "proof_sha256": [digest(paths.proofs[place]) for place in leaves], "folded_root": folded})


def verified(docs: DataFrame, known: Manifest, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check a copy of a dataset against its manifest: ``(id, leaf, subroot, root,
    proof_sha256, folded_root, verified)`` for each row of the manifest.

    ``proof_sha256`` is the digest of a row's siblings from leaf to root.
    ``folded_root`` is the root that follows from the row in ``docs`` and these
    siblings: null if ``docs`` has no such row. Rows that only ``docs`` has come
    with a null ``leaf`` and aren't verified. Rows that repeat an id are compared
    in the order of their digests.
    """
    present = docs.select(F.col(id_column).cast("long").alias("id"), row_digest(columns).alias("leaf"))
    present = with_copy_number(present).select(F.col("id").alias("other_id"), F.col("copy").alias("other_copy"), F.col("leaf").alias("present"))
    same = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("copy") == F.col("other_copy"))
    both = stored(known.leaves.join(present, same, "full"), "compared-leaves")
    rows = both.where("leaf is not null").withColumn("block", F.floor(F.col("position") / ARITY ** block_levels)).drop("other_id", "other_copy", "copy")

    wanted = rows.select("tree", "block", "position", "size", "top_position", "top_size").groupBy("tree", "block").applyInPandas(
        wanted_nodes, "for_tree string, block long, tree string, level int, position long")
    fetched = wanted.join(known.nodes.drop("size"), ["tree", "level", "position"])
    proofs = rows.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInPandas(
        expanded, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    unknown = both.where("leaf is null").select(F.col("other_id").alias("id"), *(F.lit(None).cast("string").alias(c) for c in proofs.columns[1:]))
    return proofs.union(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
