"""The Kafka reader names the missing connector instead of failing obscurely."""

import pytest

from rivulet.sources.kafka import read_kafka_log


def test_needs_exactly_one_subscription(spark):
    with pytest.raises(ValueError):
        read_kafka_log(spark, "localhost:9", topic="a", pattern="b*")


def test_missing_connector_is_reported(spark):
    try:
        df = read_kafka_log(spark, "localhost:9", topic="invoices", streaming=False)
    except RuntimeError as exc:
        assert "Kafka connector" in str(exc)
    else:
        assert df.columns == ["seq", "ts", "partition", "key", "value", "topic"]
