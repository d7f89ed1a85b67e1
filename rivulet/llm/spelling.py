"""Spelling variants: words that differ by one character from a more common one.

Two words are near if one inserted, deleted or replaced character makes one
into the other. Such an edit leaves one of two disjoint chunks of a word whole,
and moves it by one place at most. So the shorter word of a pair gives its two
chunks, the longer one its grams at the places where a chunk can be, and an
equal chunk and gram make a candidate.

Many words share a beginning or an end. Where a chunk has too many candidates,
what is left of the words is cut again by the same rule, so that a longer part
must be equal, until lists are short. In the end only the edited place is left,
and a list holds near words alone: no list, however common its chunk, is
compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Lists with at most so many pairs are compared; others are cut further.
SHORT_LIST_PAIRS = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, word)`` for each maximal run of Latin letters in each text, A-Z
    lower-cased. A null text has none."""
    runs = F.explode(F.regexp_extract_all(lower_ascii(F.col(text_column)), F.lit(LETTERS), F.lit(0)))
    return docs.select(F.col(id_column).alias("id"), runs.alias("word"))


def cut_further(rows: DataFrame) -> DataFrame:
    """Two rows for each: the first or the last half of the characters that
    aren't known to be equal joins those that are.

    ``length`` is that of the shorter word of a pair, ``inserted`` whether the
    other has one more character. ``head`` and ``tail`` characters at the ends
    of both words are equal.
    """
    left = F.col("length") - F.col("head") - F.col("tail")
    chunk = F.greatest(F.floor(left / 2), F.col("inserted").cast("int")).cast("int")
    ends = F.array(F.struct((F.col("head") + chunk).alias("head"), F.col("tail")), F.struct(F.col("head"), (F.col("tail") + chunk).alias("tail")))
    cut = rows.withColumn("ends", F.explode(ends)).withColumn("head", F.col("ends.head")).withColumn("tail", F.col("ends.tail")).drop("ends")
    return cut.withColumn("key", F.xxhash64("length", "inserted", "head", F.left("word", F.col("head")), F.right("word", F.col("tail"))))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``, once for each pair of near words in ``words(word, n)``,
    which holds no word twice."""
    length = F.length("word")
    roles = F.array(*(F.struct(size.alias("length"), F.lit(inserted).alias("inserted"), F.lit(longer).alias("longer"))
                      for size, inserted, longer in [(length, False, False), (length, True, False), (length - 1, True, True)]))
    rows = words.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*", F.lit(0).alias("head"), F.lit(0).alias("tail"))
    found = []
    while True:
        rows = stored(cut_further(rows), "word-chunks")
        short, long = F.count_if(~F.col("longer")), F.count_if("longer")
        pairs = F.when(F.first("inserted"), short * long).otherwise(short * (short - 1) / 2)
        lists = rows.groupBy("key").agg(pairs.alias("pairs")).where("pairs > 0")
        open_places = F.col("length") - F.col("head") - F.col("tail") - F.when(F.col("inserted"), 0).otherwise(1)
        listed = stored(rows.join(lists, "key").withColumn("whole", (F.col("pairs") <= SHORT_LIST_PAIRS) | (open_places <= 0)), "chunk-lists")
        compared = listed.where("whole")
        first = compared.where("not longer").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
        second = compared.where("longer or not inserted").select("key", "inserted", F.col("word").alias("b"), F.col("n").alias("n_b"))
        found.append(first.join(second, "key").where("(inserted or a < b) and levenshtein(a, b, 1) = 1").select("a", "n_a", "b", "n_b"))
        rows = listed.where("not whole").select("word", "n", "length", "inserted", "longer", "head", "tail")
        if rows.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps ``forms(word, form)`` lead in the end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left"), "word-roots")  # each round doubles the steps taken
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, word_column: str = "word", least_length: int = 5, least_count: int = 3,
                      times_more: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word.

    ``occurrences`` has a row for each use of a word; words of fewer than
    ``least_length`` characters or ``least_count`` uses, and nulls, are left out.
    ``n`` counts uses and ``n_near`` near words. A word's ``form`` is the near word
    used most (ties: the first in code point order), if it is used at least
    ``times_more`` times as often, else null, as is ``form_n``, its count.
    ``root`` is the end of the forms that begin at the word: itself, if it has
    none. Other columns of ``occurrences`` are ignored, and repeated rows are
    further uses. An empty table gives an empty one.
    """
    word = F.col(word_column).cast("string")
    counted = occurrences.select(word.alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "word-counts")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).union(pairs.select("b", "a", "n_a"))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("fewer"), "other")).alias("best"))
    is_form = -F.col("best.fewer") >= times_more * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.fewer")).alias("form_n")), "word-forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
