"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``k``
smallest hashes. Inverted lists of the retained hashes give candidate pairs,
the sketch of a pair's union estimates its similarity, and the full sets
decide. No list makes all its pairs into rows:

* documents with equal sets are one node from the start;
* a short list compares all its members;
* a long list compares its members with one leader, the member that has most
  of the frequent hashes and so lies in the middle of its family of copies;
* members without a common leader meet in the long lists, split by the next hash that a member retains.
  Documents that are half alike or more always have two hashes in a row in
  common, while pages that only share passages part. Where a list is still
  long, the hash after that splits it again, and so on: close documents share
  long runs. What is left together is compared by sketches within one task,
  and a member with many close ones that have no common leader yet becomes
  their next leader;
* members close to a leader but not linked to it may still be linked to others
  of the family. If r is linked to a but not to the leader c, the differences
  of r and of a from c have a shingle in common, so an index of these (short)
  differences finds every such link. Large families are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.tables import Among, free_name, stored
from rivulet.llm.words import Texts, mix, runs_of, slices

SKETCH_SIZE = 32
#: Lists of at most so many documents compare all their members.
SHORT_LIST = 16
#: Documents of one family that are compared in one task.
FAMILY_BLOCK = 4096
#: Members of one split list that are compared in one task. Longer lists are split by longer runs of hashes, up
#: to this length; what is longer still is compared by blocks. Of pairs with a similarity of just 0.8, two in
#: ten thousand have no four retained hashes in a row in common; three in a hundred have no six.
LIST_BLOCK, LONGEST_RUN = 1024, 4
#: An estimate from 32 values is off by less than this in all but a few of a million pairs.
ESTIMATE_MARGIN = 0.3


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text: runs of ``shingle_words``
    lower-cased words, or all words as one run in a shorter text."""
    texts = Texts(batch.column("text"))
    words = texts.word_hashes(fold_case=True)
    runs = runs_of(words, shingle_words)
    for first, last in zip(texts.first_word[:-1], texts.first_word[1:]):
        if last - first >= shingle_words:
            yield np.unique(runs[first:last - shingle_words + 1])
        else:
            yield runs_of(words[first:last], last - first) if last > first else runs[:0]


def _signed(values: np.ndarray) -> pa.Array:
    """As signed numbers in the same order."""
    return pa.array((values ^ np.uint64(1 << 63)).view(np.int64))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([*sets, np.zeros(0, np.uint64)])))


def sketches(docs: DataFrame, shingle_words: int, size: int = SKETCH_SIZE) -> DataFrame:
    """``(id, n, set_a, set_b, sketch)`` for each row of ``docs(id, text)``: the
    number of shingles, two hashes of the whole set and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = list(shingle_sets(batch, shingle_words))
                yield pa.record_batch({
                    "id": batch.column("id"),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": _signed(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)),
                    "set_b": _signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)),
                    "sketch": _lists([s[:size] for s in sets]),
                })

    return docs.mapInArrow(sketch, "id long, n long, set_a long, set_b long, sketch array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, shingles)`` for the rows of ``docs(id, text)`` whose id is in
    ``wanted(id)``. Sets of few other documents are made and moved."""
    among = Among(wanted)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for every in batches:
            for batch in slices(every.filter(pa.array(among.at(every.column("place").to_numpy()))), "text"):
                yield pa.record_batch({"id": batch.column("id"), "shingles": _lists(list(shingle_sets(batch, shingle_words)))})

    placed = docs.withColumn("place", among.place(F.col("id")))
    return placed.mapInArrow(whole_sets, "id long, shingles array<long>").join(wanted, "id", "left_semi")


def shared_hashes(nodes: DataFrame) -> DataFrame:
    """``(value, id, n, size)``: the retained hashes of ``nodes(id, n, sketch)``
    that ``size`` nodes, and so at least two, have."""
    retained = nodes.select("id", "n", F.explode("sketch").alias("value"))
    often = retained.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    return retained.join(often, "value")


def short_list_pairs(shared: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: close pairs that share a hash with few others."""
    short = shared.where(F.col("size") <= SHORT_LIST)
    left, right = short.select("value", F.col("id").alias("a"), F.col("n").alias("n_a")), short.select(
        "value", F.col("id").alias("b"), F.col("n").alias("n_b"))
    pairs = left.join(right, "value").where("a < b").where(
        F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")).select("a", "b").distinct()
    return estimated(pairs, nodes, similarity)


def estimated(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose similarity, estimated from the smallest hashes
    of their union, may reach ``similarity``."""
    sketch_of = nodes.select("id", "sketch")
    both = pairs.join(sketch_of.select(F.col("id").alias("a"), F.col("sketch").alias("s_a")), "a").join(
        sketch_of.select(F.col("id").alias("b"), F.col("sketch").alias("s_b")), "b")
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH_SIZE)
    estimate = F.size(F.array_intersect(union, F.array_intersect("s_a", "s_b"))) / F.size(union)
    return both.where(estimate >= similarity - ESTIMATE_MARGIN).select("a", "b")


def leader_pairs(shared: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: the leaders of long lists and the members in their wider
    surroundings, which hold what is linked to something linked to the leader."""
    long = shared.where(F.col("size") > SHORT_LIST)
    middle = long.groupBy("id").agg((F.count("*") / F.least(F.max("n"), F.lit(SKETCH_SIZE))).alias("frequent"))
    leaders = long.join(middle, "id").groupBy("value").agg(F.max_by("id", F.struct("frequent", -F.col("id"))).alias("a"))
    led = long.join(leaders, "value").select("a", F.col("id").alias("b")).where("a <> b").distinct()
    return estimated(led, nodes, similarity ** 2)


def close_members(members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """``(a, b, by_leader)``: the close pairs among ``members(id, sketch, leader)``
    that have no common leader.

    A member with many close ones that it hasn't met is the leader ``a`` of all
    in its wider surroundings, and these have met each other then: the links
    among them are found by :func:`family_links`.
    """
    members = members.drop_duplicates("id").sort_values("id", ignore_index=True)
    ids, lengths = members["id"].to_numpy(), members["sketch"].map(len).to_numpy()
    count, most = len(ids), np.iinfo(np.int64).max
    flat = np.concatenate(members["sketch"].to_numpy())
    table = np.full((count, SKETCH_SIZE), most)
    table[np.arange(SKETCH_SIZE) < lengths[:, None]] = flat
    ends = table[:, -1]  # up to here a sketch has all hashes of its set
    _, code = np.unique(flat, return_inverse=True)
    having = np.repeat(np.arange(count), lengths)[np.argsort(code, kind="stable")]
    begin, at = np.r_[0, np.cumsum(np.bincount(code))], np.r_[0, np.cumsum(lengths)]
    leader = members["leader"].to_numpy()
    met, found = leader[:, None] == leader, []
    for row in range(count):
        if met[row, row:].all():
            continue
        common = np.bincount(np.concatenate([having[begin[c]:begin[c + 1]] for c in code[at[row]:at[row + 1]]]), minlength=count)
        some = np.flatnonzero(common)
        of_others = np.minimum((table[some] <= ends[row]).sum(axis=1), lengths[some])
        own = np.searchsorted(table[row, :lengths[row]], ends[some], side="right")
        estimate = common[some] / (own + of_others - common[some])
        near = some[estimate >= similarity - ESTIMATE_MARGIN]
        near = near[(near > row) & ~met[row, near]]
        by_leader = len(near) > SHORT_LIST
        if by_leader:
            near = some[estimate >= similarity ** 2 - ESTIMATE_MARGIN]
            met[np.ix_(near, near)] = True
            near = near[near != row]
        found.append(pd.DataFrame({"a": ids[row], "b": ids[near], "by_leader": by_leader}))
    return pd.concat([pd.DataFrame({"a": ids[:0], "b": ids[:0], "by_leader": met[0, :0]}), *found])


def long_list_pairs(shared: DataFrame, nodes: DataFrame, led: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, by_leader)``: close pairs that share hashes with many others
    only and have no common leader in ``led(a, b)``."""
    # Two sets of this similarity have this share of each other's shingles.
    needed = 2 * similarity / (1 + similarity) - ESTIMATE_MARGIN
    frequent = shared.where(F.col("size") > SHORT_LIST).groupBy("id").agg(F.collect_set("value").alias("often"))
    # Fewer frequent hashes than this can't make a pair close. Rare ones, which such a pair doesn't share, are null.
    frequent = frequent.join(nodes.select("id", "sketch"), "id").where(F.size("often") >= needed * F.size("sketch"))
    frequent = stored(frequent.select("id", F.transform("sketch", lambda x: F.when(F.array_contains("often", x), x)).alias("values")), "frequent-hashes")
    # Of hashes of which more than half are shared, two in a row are.
    run = 2 if needed >= 0.5 else 1
    families = led.groupBy("a").agg(F.count("*").alias("family"))
    leader_of = led.join(families, "a").union(families.select("a", "a", "family")).groupBy(F.col("b").alias("id")).agg(
        F.max_by("a", F.struct("family", "a")).alias("leader"))
    frequent = frequent.join(leader_of, "id", "left").withColumn("leader", F.coalesce("leader", "id"))
    rows, short = frequent.select("id", "leader", "values", F.explode(F.sequence(F.lit(1), F.greatest(F.size("values"), F.lit(1)))).alias("at")), []
    while True:
        hashes = F.slice("values", F.col("at"), run)
        keyed = rows.where((F.size(hashes) == run) & F.forall(hashes, lambda x: x.isNotNull())).withColumn("key", F.xxhash64(hashes))
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("leader").alias("one"), F.max("leader").alias("other")).where("one <> other")
        listed = stored(keyed.join(sizes.select("key", "size"), "key"), "split-lists")
        done = F.lit(True) if run >= LONGEST_RUN else F.col("size") <= LIST_BLOCK
        short.append(listed.where(done).select("key", "size", "id", "leader"))
        rows, run = listed.where(~done).drop("key", "size"), run + 1
        if rows.isEmpty():
            break
    keyed = short[0]
    for more in short[1:]:
        keyed = keyed.union(more)
    blocks = F.ceil(F.col("size") / LIST_BLOCK).cast("int")
    members = keyed.withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = members.select("key", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with_block"), "id", "leader")
    return placed.join(nodes.select("id", "sketch"), "id").groupBy("key", "block", "with_block").applyInPandas(
        lambda rows: close_members(rows, similarity), "a long, b long, by_leader boolean")


def candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, by_leader)``: the pairs of ``nodes(id, n, sketch)`` to decide on
    full sets. ``by_leader`` pairs have the leader of a family as ``a``; they may
    be less similar, since families are searched further."""
    shared = stored(shared_hashes(nodes), "shared-shingles")
    pairs = short_list_pairs(shared, nodes, similarity).withColumn("by_leader", F.lit(False))
    led = stored(leader_pairs(shared, nodes, similarity), "led-members")
    pairs = pairs.union(led.withColumn("by_leader", F.lit(True))).union(long_list_pairs(shared, nodes, led, similarity))
    return pairs.groupBy("a", "b").agg(F.max("by_leader").alias("by_leader"))


def is_linked(common, total, percent: int):
    """100 * common >= percent * union, in whole numbers."""
    return 100 * common >= percent * (total - common)


def family_links(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the members of a family which its leader doesn't join.

    ``members`` has ``id``, ``n``, ``joined`` (linked to the leader) and
    ``apart`` (the shingles that only the member or only the leader has).
    Returns a spanning set of links, not every pair.
    """
    members = members.drop_duplicates("id").sort_values("id", ignore_index=True)
    ids, n, joined = members["id"].to_numpy(), members["n"].to_numpy(), members["joined"].to_numpy()
    lengths = members["apart"].map(len).to_numpy()
    _, code = np.unique(np.concatenate(members["apart"].to_numpy()), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), lengths)
    order = np.argsort(code, kind="stable")
    having, begin = owner[order], np.r_[0, np.cumsum(np.bincount(code))]
    group = np.where(joined, -1, np.arange(len(ids)))
    at, found = np.r_[0, np.cumsum(lengths)], []
    for row in np.flatnonzero(~joined):
        lists = [having[begin[c]:begin[c + 1]] for c in code[at[row]:at[row + 1]]]
        common = np.bincount(np.concatenate(lists), minlength=len(ids)) if lists else np.zeros(len(ids), int)
        differing = lengths[row] + lengths - 2 * common
        total = n[row] + n
        linked = np.flatnonzero(is_linked((total - differing) // 2, total, percent))
        for other in linked[np.unique(group[linked], return_index=True)[1]]:
            if group[other] != group[row]:
                found.append((ids[row], ids[other]))
                group[group == group[other]] = group[row]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_between(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b)``: links among the candidate ``pairs`` and within the families
    around their leaders, decided on the full sets of ``docs(id, text)``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(full_sets(docs, wanted, shingle_words), "shingle-sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    joined = is_linked(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b"), percent)
    apart = F.when(F.col("by_leader"), F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")))
    checked = stored(both.select("a", "b", "by_leader", F.size("set_b").cast("long").alias("n"), joined.alias("joined"),
                                 apart.alias("apart")).where("joined or by_leader"), "checked-pairs")

    led = checked.where("by_leader")
    # Only members that the leader doesn't join look for others: each of their blocks meets every block, and those of joined ones nothing else.
    apart_blocks, joined_blocks = (F.ceil(F.count_if(c) / FAMILY_BLOCK).cast("int") for c in (~F.col("joined"), F.col("joined")))
    open_families = led.groupBy("a").agg(F.count("*").alias("size"), apart_blocks.alias("apart_blocks"), joined_blocks.alias("joined_blocks")).where(
        "apart_blocks > 0 and size > 1")
    own = F.when(F.col("joined"), F.col("apart_blocks") + F.pmod(F.xxhash64("b"), F.col("joined_blocks"))).otherwise(F.pmod(F.xxhash64("b"), F.col("apart_blocks")))
    meets = F.when(F.col("joined"), F.col("apart_blocks")).otherwise(F.col("apart_blocks") + F.col("joined_blocks"))
    members = led.join(open_families, "a").withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    within = members.select(
        F.col("a").alias("leader"), F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with_block"),
        F.col("b").alias("id"), "n", "joined", "apart",
    ).groupBy("leader", "block", "with_block").applyInPandas(lambda rows: family_links(rows, percent), "a long, b long")
    return checked.where("joined").select("a", "b").union(within)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Near-duplicate groups: one row per row of ``docs`` with ``id``,
    ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (whether it is that one).

    Two documents are linked when ``100 * common >= percent * union`` over
    their sets of ``shingle_words``-word shingles (words lower-cased, A-Z
    only). Texts that are null or have no word are linked with nothing; a
    shorter text is one shingle. Rows that repeat an id are one document with
    the links of both. A row without an id is in no group: its
    ``component_id`` is null and it is kept.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    made = stored(sketches(docs, shingle_words), "sketches")
    linkable = made.where("id is not null and n > 0")
    nodes = linkable.groupBy("n", "set_a", "set_b").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "distinct-sets")
    similarity = percent / 100
    pairs = stored(candidates(nodes, similarity), "candidate-pairs")
    links = links_between(pairs, docs.where("id is not null"), shingle_words, percent)
    same_set = linkable.join(nodes.select("n", "set_a", "set_b", F.col("id").alias("node")), ["n", "set_a", "set_b"])
    repeated = linkable.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").select("id")
    links = links.union(same_set.join(repeated, "id", "left_semi").select("id", "node"))
    groups = connected_components(links)

    of_set = nodes.join(groups, "id", "left").select("n", "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return made.select("id", "n", "set_a", "set_b").join(of_set, ["n", "set_a", "set_b"], "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def first_of_groups(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the
    smallest id. Of rows that repeat an id one stays; rows without an id all do."""
    groups = stored(near_duplicates(docs, id_column=id_column, **options).select("id", "kept"), "groups")
    repeated = groups.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1 and id is not null")
    left_out = groups.where(~F.col("kept")).select("id").distinct()
    doubtful = stored(repeated.select("id", F.lit(False).alias("dropped")).join(left_out, "id", "left_anti").union(
        left_out.select("id", F.lit(True))), "doubtful-ids")

    own_id, other_id, dropped = F.col(id_column).cast("long"), free_name(docs, "other_id"), free_name(docs, "dropped")
    maybe = Among(doubtful).column(own_id)
    # Most documents stay where they are; only those that may be left out are joined.
    joined = docs.where(maybe).join(doubtful.toDF(other_id, dropped), own_id == F.col(other_id), "left").where(
        F.col(dropped).isNull() | ~F.col(dropped))
    once = joined.where(F.col(other_id).isNotNull()).dropDuplicates([other_id])
    return docs.where(~maybe).unionByName(joined.where(F.col(other_id).isNull()).select(*docs.columns)).unionByName(once.select(*docs.columns))
