"""Declared schemas of the keyed logs and readers for batch and streaming.

A log is a folder (or a single Parquet file) named ``<name>.parquet`` under a
root folder. Schemas are declared, never inferred, so a stream can start on an
empty folder and a batch read never samples data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KV_LOG = "seq BIGINT, ts TIMESTAMP, key STRING, value STRING"
FEED = "seq BIGINT, ts TIMESTAMP, partition INT, line STRING"
ADDRESS = "STRUCT<AddressLine: STRING, City: STRING, State: STRING, PinCode: STRING, ContactNumber: STRING>"
LINE_ITEM = "STRUCT<ItemCode: STRING, ItemDescription: STRING, ItemPrice: DOUBLE, ItemQty: INT, TotalValue: DOUBLE>"
INVOICE_FIELDS = (
    "InvoiceNumber STRING, CreatedTime BIGINT, StoreID STRING, PosID STRING, CustomerCardNo STRING, "
    "CustomerType STRING, TotalAmount DOUBLE, NumberOfItem INT, PaymentMethod STRING, TaxableAmount DOUBLE, "
    f"CGST DOUBLE, SGCT DOUBLE, CESS DOUBLE, DeliveryType STRING, DeliveryAddress {ADDRESS}, "
    f"InvoiceLineItems ARRAY<{LINE_ITEM}>"
)

SCHEMAS = {
    "text_lines": KV_LOG,
    "colour_votes": KV_LOG,
    "profile_updates": KV_LOG,
    "purchases": KV_LOG,
    "bank_transactions": (
        "seq BIGINT, ts TIMESTAMP, partition INT, producer_id BIGINT, producer_seq BIGINT, key STRING, value STRING"
    ),
    "pos_invoices": f"seq BIGINT, ts TIMESTAMP, key STRING, {INVOICE_FIELDS}",
    "invoice_feed": FEED,
    "click_feed": FEED,
    "heartbeat_feed": FEED,
    "ratings": "title STRING, release_year INT, rating DOUBLE, timestamp STRING",
    "txn_log": (
        "seq BIGINT, ts TIMESTAMP, producer_id BIGINT, txn_id BIGINT, topic STRING, key STRING, "
        "value STRING, marker STRING"
    ),
}

# Column order of an invoice record, from InvoiceNumber to InvoiceLineItems.
INVOICE_COLUMNS = [
    "InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerCardNo", "CustomerType", "TotalAmount",
    "NumberOfItem", "PaymentMethod", "TaxableAmount", "CGST", "SGCT", "CESS", "DeliveryType",
    "DeliveryAddress", "InvoiceLineItems",
]


def table_location(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``.

    Written as a one-name glob, so a stream's file index treats a single
    Parquet file and a folder of part files alike.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_log(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Batch read of a log table with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_location(root, name))


def stream_log(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Read a log as an unbounded stream from its earliest file.

    The file source remembers which files it has committed in the query's
    checkpoint, so a restarted query resumes where it stopped and files that
    land later are picked up by the same running query.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location or table_location(root, name))
