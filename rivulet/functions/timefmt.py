"""Time expressions: strict ISO-8601 instants and millisecond formatting.

Everything here assumes a UTC session (see :func:`rivulet.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant as ``Instant.parse`` reads it: date, 'T', time,
# an optional fraction of 1-9 digits and a literal 'Z'.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def ts_to_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def parse_instant_ms(text: Column) -> Column:
    """Timestamp cut to milliseconds, or null when ``text`` is not a strict
    ISO-8601 UTC instant (a bare date, a space instead of 'T', no 'Z', an
    impossible month or day all give null)."""
    parsed = text.try_cast("timestamp")
    return F.when(text.rlike(ISO_INSTANT), millis_to_ts(ts_to_millis(parsed)))


def instant_text(ts: Column) -> Column:
    """``Instant.toString`` of a millisecond timestamp:
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``, leaving out a ``.000`` fraction."""
    ms = F.pmod(ts_to_millis(ts), F.lit(1000))
    frac = F.when(ms == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(ms.cast("string"), 3, "0")))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z")))
