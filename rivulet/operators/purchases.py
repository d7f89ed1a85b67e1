"""Fields read out of ``name=value;`` purchase and profile text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import field_after

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def tier_of(profile: Column) -> Column:
    """Tier text after ``tier=``, trimmed and lower-cased; null if absent."""
    return F.lower(F.trim(field_after(profile, "tier=")))


def amount_of(purchase: Column) -> Column:
    """Number after ``amount=``; 0 when absent or not written as a decimal number
    (``NaN``, ``Infinity`` and ``1d`` aren't)."""
    text = field_after(purchase, "amount=")
    return F.coalesce(F.when(text.rlike(_DECIMAL), text.try_cast("double")), F.lit(0.0))


def sku_of(purchase: Column) -> Column:
    """Product code after ``sku=``; null when absent."""
    return field_after(purchase, "sku=")
