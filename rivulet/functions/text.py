"""Text expressions: word splitting with Java ``String.split`` semantics and
``name=value;`` field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not word characters in Java's ASCII ``\W``: everything
# except ASCII letters, digits and underscore. Accented letters are separators.
NON_WORD = "[^A-Za-z0-9_]+"

def _java_split(value: Column, sep: str, trailing: str) -> Column:
    """Lower-case ``value`` and split it the way ``String.split(regex)`` does.

    Java drops trailing empty strings, keeps a leading one, returns ``[""]``
    for an empty input and nothing for an input made only of separators.
    Null gives null, which ``explode`` turns into no rows.
    """
    low = F.lower(value)
    stripped = F.regexp_replace(low, trailing + r"\z", "")
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when(stripped == "", F.when(low == "", F.array(F.lit(""))).otherwise(F.array().cast("array<string>")))
        .otherwise(F.split(stripped, sep))
    )


def split_words(value: Column) -> Column:
    """Words of a line: lower-cased, split on runs of non-word characters."""
    return _java_split(value, NON_WORD, NON_WORD)


def split_on_space(value: Column) -> Column:
    """Words of a line split on each single space; punctuation stays in words
    and two spaces in a row give an empty word."""
    return _java_split(value, " ", " +")


def field_after(value: Column, tag: str) -> Column:
    """Text after the first ``tag`` up to the next ``;`` or the end; null when
    ``tag`` does not occur. ``field_after(v, "tier=")`` on ``tier=gold;x=1``
    gives ``gold``."""
    pos = F.instr(value, tag)
    rest = value.substr(pos + F.lit(len(tag)), F.length(value) + F.lit(1))
    return F.when(pos > 0, F.substring_index(rest, ";", 1))


def lower_before_comma(value: Column) -> Column:
    """Lower-cased text before the first comma (the whole text without one)."""
    return F.lower(F.substring_index(value, ",", 1))
