"""JSON payloads that are nearly right. All of them are made up."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions.jsonfmt import decode_strict, read_dynamic
from rivulet.functions.timefmt import parse_instant_ms

STRICT = [
    ('{"id": 1.50, "total": 2}', True, "1.50", 2.0), ('{"id": 1e3, "total": "2.5"}', True, "1e3", 2.5), (' {"id": "x"} ', True, "x", None),
    ('{"id": "\\"id\\": 5"}', True, '"id": 5', None), ('{"total": "1d"}', False, None, None), ('{"total": "NaN"}', False, None, None),
    ('{"id": "x"} y', False, None, None), ('{"id": "x"}{"id": "y"}', False, None, None), ('{"id": "x"}] y', False, None, None),
    ('{"id": "x"}, {"id": "y"}', False, None, None), ('{"id": "x", "other": 1}', False, None, None), ('["id"]', False, None, None), ("", False, None, None),
]


@pytest.mark.parametrize("payload, decoded, number, total", STRICT)
def test_typed_records(spark, payload, decoded, number, total):
    row = decode_strict(spark.createDataFrame([(payload,)], "p string"), F.col("p"), {"id": "text", "total": "double"}).first()
    assert (row["decoded"], row["id"], row["total"]) == (decoded, number, total)


def test_schemaless_records(spark):
    df = spark.createDataFrame([('{"n": 1}',), ('{"n": 1} x',), ("[1]",), (None,)], "p string")
    assert [r["malformed"] for r in read_dynamic(df, F.col("p"), [], ["n"]).collect()] == [False, True, True, True]


def test_a_time_ends_with_its_zone(spark):
    df = spark.createDataFrame([("2031-03-09T10:00:00Z",), ("2031-03-09T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_instant_ms(F.col("t"))).collect()] == [False, True]
