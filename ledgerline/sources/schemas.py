"""Declared schemas of the inputs and outputs.

Schemas are declared rather than inferred: inference costs an extra pass over
every source and silently changes types when a file changes.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerline.functions.money import AMOUNT_TYPE, MONEY_TYPE, PRICE_TYPE, TOTAL_TYPE

ITEM_TYPE = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# The customer file.
SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

# One element of a daily order file.
ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
    ]
)

# Order records with their delivery position.
ORDER_RECORDS = T.StructType(
    list(ORDER_FIELDS.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("file_modified_at", T.TimestampNTZType()),
    ]
)

# The refund file.
REFUND_LINES = T.StructType(
    [
        T.StructField("refund_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# Cleaned orders: one row per valid paid order of an active customer.
ORDERS_CLEAN = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("items_sold", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("total_amount", TOTAL_TYPE),
    ]
)

# Staged refunds: typed, unchanged in content.
STAGED_REFUNDS = T.StructType(
    [
        T.StructField("refund_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The published daily summary.
SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("items_sold", T.LongType()),
        T.StructField("gross_revenue_eur", MONEY_TYPE),
        T.StructField("refunds_eur", MONEY_TYPE),
        T.StructField("net_revenue_eur", MONEY_TYPE),
    ]
)

SUMMARY_KEY = ["date", "city", "channel"]
SUMMARY_MEASURES = [
    "orders_count",
    "unique_customers",
    "items_sold",
    "gross_revenue_eur",
    "refunds_eur",
    "net_revenue_eur",
]
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

# Record order: file name, then position in the file's array.
RECORD_ORDER = ["source_file", "source_pos"]

__all__ = [
    "ITEM_TYPE",
    "ORDERS_CLEAN",
    "ORDER_FIELDS",
    "ORDER_RECORDS",
    "PRICE_TYPE",
    "RECORD_ORDER",
    "REFUND_LINES",
    "SHOPPERS",
    "STAGED_REFUNDS",
    "SUMMARY",
    "SUMMARY_COLUMNS",
    "SUMMARY_KEY",
    "SUMMARY_MEASURES",
]
