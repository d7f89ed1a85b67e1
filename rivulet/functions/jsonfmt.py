"""JSON decoding on the JVM through Spark's variant type.

Two styles, matching how keyed logs carry JSON:

* :func:`decode_strict` for typed records: the payload must be one JSON
  object whose fields all belong to a declared set, each of an allowed type.
* :func:`read_dynamic` for schemaless records read field by field.

Both parse each payload once: the parsed document and the field types are
projected as columns, and the results come out of a one-row ``inline`` so
that a later filter on them is evaluated above the decoding instead of being
pushed below it with the decoding inlined into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)"
_NUMBER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_LIST = "_json_list"
_DOC = "_json_doc"
_KEYS = "_json_keys"
_TYPES = "_json_types"
_MALFORMED = "_json_malformed"
# How a JSON object begins; no other valid JSON does.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _field_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level field: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for JSON null, and SQL null
    when the field is missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _literal(text: Column, name: str) -> Column:
    """A top-level number as it is written, which parsing doesn't keep."""
    return F.nullif(F.regexp_extract(text, rf'"{name}"\s*:\s*({_JSON_NUMBER})', 1), F.lit(""))


def _with_document(df: DataFrame, text: Column, names: list[str], keys: bool) -> DataFrame:
    """Add the parsed document in ``text``, null if anything but blank space
    follows it. The parser stops after one value, so the text is read as the
    first element of a list whose second marks the end: the text's own hash,
    which it can't hold."""
    end = F.xxhash64(text).cast("string")
    staged = df.withColumn(_LIST, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))))
    staged = staged.withColumn(_DOC, F.when(F.try_variant_get(_LIST, "$[1]", "string") == end, F.variant_get(_LIST, "$[0]", "variant")))
    if keys:
        staged = staged.withColumn(_KEYS, F.json_object_keys(text))
    return staged.withColumn(_TYPES, F.struct(*[_field_type(F.col(_DOC), n).alias(n) for n in names]))


def decode_strict(df: DataFrame, payload: Column, fields: dict[str, str], ok_col: str = "decoded") -> DataFrame:
    """Add ``ok_col`` and one column per field of a typed record in ``payload``.

    ``fields`` maps each allowed field to ``"text"`` or ``"double"``. A text
    field takes a JSON string as is or a bare JSON number as its text; a
    double field takes a JSON number or a string holding one. Missing fields
    and JSON null give null. ``ok_col`` is false for a null payload, bad
    JSON, a non-object, an unknown field or a value of the wrong type, and
    then every field is null.
    """
    names = list(fields)
    staged = _with_document(df, payload, names, keys=True)
    v = F.col(_DOC)
    keys = F.col(_KEYS)
    ok = v.isNotNull() & keys.isNotNull() & F.forall(keys, lambda k: k.isin(names))
    values = []
    for name in names:
        t = F.col(f"{_TYPES}.{name}")
        absent = t.isNull() | (t == "VOID")
        is_num = t.rlike(_NUMERIC)
        if fields[name] == "text":
            good = absent | (t == "STRING") | is_num
            as_text = F.try_variant_get(v, f"$.{name}", "string")
            value = F.when(~absent & good, F.when(is_num, F.coalesce(_literal(payload, name), as_text)).otherwise(as_text))
        elif fields[name] == "double":
            as_text = F.try_variant_get(v, f"$.{name}", "string")
            as_text = F.when(as_text.rlike(rf"^\s*{_JSON_NUMBER}\s*$"), as_text.try_cast("double"))
            value = F.when(is_num, F.try_variant_get(v, f"$.{name}", "double")).when(t == "STRING", as_text)
            good = absent | value.isNotNull()
            value = F.when(~absent, value)
        else:
            raise ValueError(f"unknown field kind {fields[name]!r}")
        ok = ok & F.coalesce(good, F.lit(False))
        values.append(value)
    ok = F.coalesce(ok, F.lit(False))
    record = F.struct(ok.alias(ok_col), *[F.when(ok, val).alias(n) for n, val in zip(names, values)])
    return staged.select(*df.columns, F.inline(F.array(record)))


def _lenient_int(v: Column, t: Column, name: str) -> Column:
    """Integer reading of a field the way a JSON tree's ``asInt`` is used for
    amounts: an integer as is, a number with a fraction truncated toward zero,
    text holding a number read in the same way, other text and other values 0,
    missing or JSON null gives null."""
    text = F.try_variant_get(v, f"$.{name}", "string")
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("long"))
        .when(t.rlike(_INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "long"))
        .when(t.rlike(_NUMERIC), F.try_variant_get(v, f"$.{name}", "double").try_cast("long"))
        .when(t == "STRING", F.when(text.rlike(_NUMBER_TEXT), F.regexp_extract(text, _NUMBER_TEXT, 1).try_cast("long")).otherwise(F.lit(0)))
        .otherwise(F.lit(0))
    )


def read_dynamic(df: DataFrame, value: Column, text_fields: list[str], int_fields: list[str]) -> DataFrame:
    """Add ``malformed`` and the named fields of schemaless JSON in ``value``.

    ``malformed`` is true when ``value`` is null or not a JSON object, and
    then every field is null. Unknown fields are ignored.
    """
    v, malformed = F.col(_DOC), F.col(_MALFORMED)
    is_object = v.isNotNull() & value.rlike(_OBJECT_START)
    staged = _with_document(df, value, int_fields, keys=False).withColumn(_MALFORMED, ~F.coalesce(is_object, F.lit(False)))
    members = [F.when(~malformed, F.try_variant_get(v, f"$.{n}", "string")).alias(n) for n in text_fields]
    members += [F.when(~malformed, _lenient_int(v, F.col(f"{_TYPES}.{n}"), n)).alias(n) for n in int_fields]
    record = F.struct(malformed.alias("malformed"), *members)
    return staged.select(*df.columns, F.inline(F.array(record)))


def read_integer(df: DataFrame, value: Column, field: str) -> DataFrame:
    """Add ``field``: the JSON integer of that name in the one JSON object in
    ``value``. It is null for anything else, text and fractions such as 5.0
    included, and for integers beyond 64 bits."""
    staged = _with_document(df, value, [field], keys=False)
    whole = F.when(F.col(f"{_TYPES}.{field}").rlike(_INTEGER_TYPES), F.try_variant_get(_DOC, f"$.{field}", "long"))
    return staged.select(*df.columns, F.inline(F.array(F.struct(whole.alias(field)))))
