"""Favourite-colour votes: ``user,colour`` lines where users change their mind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running

# Colours a vote may name.
VALID_COLOURS = ["red", "blue", "green"]


def parse_votes(lines: DataFrame, value_col: str = "value", colours: list[str] = VALID_COLOURS) -> DataFrame:
    """Valid votes ``seq, user, colour`` (plus any other input columns).

    A vote is a non-null value containing a comma; user and colour are the
    lower-cased first and second comma fields, untrimmed. Votes without a
    second field or naming another colour are dropped; extra fields are
    ignored.
    """
    parts = F.split(F.col(value_col), ",")
    return (
        lines.where(F.col(value_col).contains(","))
        .withColumn("user", F.lower(F.get(parts, 0)))
        .withColumn("colour", F.lower(F.get(parts, 1)))
        .where(F.col("colour").isin(colours))
    )


def current_favourites(votes: DataFrame) -> DataFrame:
    """``user, colour, seq`` of each user's latest valid vote."""
    return (
        votes.groupBy("user")
        .agg(F.max_by(F.struct("colour", "seq"), F.col("seq")).alias("v"))
        .select("user", "v.colour", "v.seq")
    )


def favourite_counts(votes: DataFrame) -> DataFrame:
    """``colour, n``: users whose current colour it is, for every colour any
    valid vote named; a colour everyone left stays with 0."""
    counts = current_favourites(votes).groupBy("colour").agg(F.count(F.lit(1)).alias("n"))
    named = votes.select("colour").distinct()
    return named.join(counts, "colour", "left").select("colour", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def voter_state() -> list[Running]:
    """A user's colour after some votes."""
    return [Running("previous", "last", F.col("colour"))]


def colour_state() -> list[Running]:
    """A colour's count after some steps of :func:`colour_steps`."""
    return [Running("n", "sum", F.col("d"))]


def with_previous_colour(votes: DataFrame, splits: list[float] | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Add ``previous``: the colour of the user's previous valid vote."""
    return running(votes, ["user"], ["seq"], voter_state(), inclusive=False, splits=splits, carried=carried)


def colour_steps(votes: DataFrame, splits: list[float] | None = None, carried: DataFrame | None = None) -> DataFrame:
    """``seq, step, colour, d``: what each vote takes from a colour and adds to one.

    A vote by a user who already had a colour gives (old colour, -1) as step 0
    and then (new colour, +1) as step 1, even when both are equal; a first
    vote gives only step 1.
    """
    prev = with_previous_colour(votes, splits, carried)
    steps = F.when(
        F.col("previous").isNotNull(),
        F.array(
            F.struct(F.lit(0).alias("step"), F.col("previous").alias("c"), F.lit(-1).alias("d")),
            F.struct(F.lit(1).alias("step"), F.col("colour").alias("c"), F.lit(1).alias("d")),
        ),
    ).otherwise(F.array(F.struct(F.lit(1).alias("step"), F.col("colour").alias("c"), F.lit(1).alias("d"))))
    return prev.select("seq", F.explode(steps).alias("e")).select("seq", "e.step", F.col("e.c").alias("colour"), "e.d")


def counts_after(steps: DataFrame, splits: list[float] | None = None, carried: DataFrame | None = None) -> DataFrame:
    """``seq, step, colour, n``: the count of the step's colour after it."""
    out = running(steps, ["colour"], ["seq", "step"], colour_state(), splits=splits, carried=carried)
    return out.select("seq", F.col("step").cast("int"), "colour", F.col("n").cast("long"))


def colour_count_changelog(votes: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Every change to the per-colour counts of current favourites, the
    subtraction before the addition: ``seq, step, colour, n``."""
    return counts_after(colour_steps(votes, splits), splits)


def vote_flips(votes: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Per user: valid ``votes``, ``changes`` (votes whose colour differs
    from the previous valid vote) and ``current`` colour."""
    prev = with_previous_colour(votes, splits)
    changed = F.col("previous").isNotNull() & (F.col("previous") != F.col("colour"))
    return prev.groupBy("user").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(changed, 1)).alias("changes"),
        F.max_by("colour", "seq").alias("current"),
    )
