"""Column expressions shared by the operators; all run inside the JVM."""

from rivulet.functions.text import split_words, split_on_space, field_after, lower_before_comma
from rivulet.functions.timefmt import parse_instant_ms, instant_text, millis_to_ts, ts_to_millis
from rivulet.functions.jsonfmt import decode_strict, read_dynamic

__all__ = [
    "split_words", "split_on_space", "field_after", "lower_before_comma",
    "parse_instant_ms", "instant_text", "millis_to_ts", "ts_to_millis",
    "decode_strict", "read_dynamic",
]
