"""Bronze: raw text rows typed against a fixed schema, with lineage.

Every typed column goes through the strict parsers, so a malformed value
becomes NULL instead of failing the scan or being silently reinterpreted. Text
columns are copied unchanged, white space and case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.parsing import parse_amount, parse_long

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "customer_email")
ORDER_COLUMNS = ("order_id", "customer_id", "amount", "city")
FEED_COLUMNS = CUSTOMER_COLUMNS + ("change_type", "sequence_num")
LINEAGE_COLUMNS = ("_source_file", "_ingested_at")
# Hidden source-line column carried when a later step needs the extract line.
LINE_COLUMN = "_line_no"


def _lineage(keep_line: bool) -> list:
    cols = [F.col("source_file").alias("_source_file"), F.current_timestamp().alias("_ingested_at")]
    if keep_line:
        cols.append(F.col("line_no").alias(LINE_COLUMN))
    return cols


def customers_bronze(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Customer extract rows: id as BIGINT, text columns unchanged, lineage added."""
    return raw.select(
        parse_long("customer_id").alias("customer_id"),
        "customer_name",
        "city",
        "customer_email",
        *_lineage(keep_line),
    )


def orders_bronze(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Order extract rows: ids as BIGINT, amount as decimal(10,2), city unchanged."""
    return raw.select(
        parse_long("order_id").alias("order_id"),
        parse_long("customer_id").alias("customer_id"),
        parse_amount("amount").alias("amount"),
        "city",
        *_lineage(keep_line),
    )


def feed_bronze(raw: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Change-feed rows: key and sequence as BIGINT, everything else unchanged."""
    return raw.select(
        parse_long("customer_id").alias("customer_id"),
        "customer_name",
        "city",
        "customer_email",
        "change_type",
        parse_long("sequence_num").alias("sequence_num"),
        *(["delivered_at"] if keep_delivery else []),
    )
