"""Record-level rules on order records: status, basket lines and totals.

Nothing here shuffles: every rule is evaluated inside one record, with array
higher-order functions for the basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    LINE_AMOUNT_TYPE,
    basket_measures,
    business_date,
    has_valid_item,
    parse_local_timestamp,
    price6,
)

PAID = "paid"


def is_paid(status: Column) -> Column:
    """Status equals ``paid`` exactly: case and blanks matter, null fails."""
    return F.coalesce(status == F.lit(PAID), F.lit(False))


def with_measures(records: DataFrame) -> DataFrame:
    """Add the basket measures (``valid_items``, ``rejected_items``,
    ``items_sold``, ``total_amount``), ``paid`` and ``valid`` flags to records.

    ``valid`` means paid with at least one valid item; it is what every cleaning
    rule keeps.  It is computed from the raw basket with a short-circuiting
    test rather than from the fold, so a filter on it never re-evaluates the
    fold (which runs once, in this projection).
    """
    m = basket_measures(F.col("items"))
    return (
        records.withColumn("_m", m)
        .withColumns(
            {
                "valid_items": F.col("_m.valid_items"),
                "rejected_items": F.col("_m.rejected_items"),
                "items_sold": F.col("_m.items_sold"),
                "total_amount": F.col("_m.total_amount"),
                "paid": is_paid(F.col("payment_status")),
            }
        )
        .drop("_m")
        .withColumn("valid", F.col("paid") & has_valid_item(F.col("items")))
    )


def paid_orders(records: DataFrame) -> DataFrame:
    """Records whose status is exactly ``paid``, copies kept, with basket length."""
    return records.where(is_paid(F.col("payment_status"))).select(
        "source_file",
        "source_pos",
        "order_id",
        "customer_id",
        "channel",
        "created_at",
        "payment_status",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
    )


def order_lines(records: DataFrame) -> DataFrame:
    """One row per basket line of every record, any status; empty and null
    baskets give no row.  ``price`` is the unit price at six places and
    ``line_amount`` the exact product with ``qty``."""
    return (
        records.select("source_file", "source_pos", "order_id", F.posexplode("items").alias("line_no", "item"))
        .select(
            "source_file",
            "source_pos",
            F.col("line_no").cast("int").alias("line_no"),
            "order_id",
            F.col("item.sku").alias("sku"),
            F.col("item.qty").alias("qty"),
            price6(F.col("item.unit_price")).alias("price"),
        )
        .withColumn("line_amount", (F.col("qty") * F.col("price")).cast(LINE_AMOUNT_TYPE))
    )


def valid_order_lines(records: DataFrame) -> DataFrame:
    """Basket lines with a price above zero; quantity and status are not checked."""
    return order_lines(records).where(F.col("price") > 0)


def nonempty_orders(records: DataFrame) -> DataFrame:
    """Records, any status, still holding at least one valid line."""
    return (
        with_measures(records.where(has_valid_item(F.col("items"))))
        .select("source_file", "source_pos", "order_id", "valid_items", "rejected_items")
    )


def rejected_items(records: DataFrame) -> DataFrame:
    """Every rejected line (null, zero or negative price) of a paid record,
    taken before deduplication and before the customer lookup, with a message."""
    lines = (
        records.where(is_paid(F.col("payment_status")))
        .select("source_file", "source_pos", "order_id", F.posexplode("items").alias("line_no", "item"))
        .select(
            "source_file",
            "source_pos",
            F.col("line_no").cast("int").alias("line_no"),
            "order_id",
            F.col("item.sku").alias("sku"),
            price6(F.col("item.unit_price")).alias("price"),
        )
        .where(F.coalesce(F.col("price") <= 0, F.lit(True)))
    )
    reason = F.when(F.col("price").isNull(), F.lit("missing price")).otherwise(F.lit("price not above zero"))
    return lines.withColumn(
        "message",
        F.format_string(
            "order %s: item %s rejected (%s: %s)",
            F.col("order_id"),
            F.coalesce(F.col("sku"), F.lit("<no sku>")),
            reason,
            F.coalesce(F.col("price").cast("string"), F.lit("null")),
        ),
    )


def order_totals(records: DataFrame) -> DataFrame:
    """Per record, any status: valid line count, items sold and exact amount."""
    return with_measures(records).select(
        "source_file", "source_pos", "order_id", "valid_items", "items_sold", "total_amount"
    )


def parse_order_timestamps(records: DataFrame) -> DataFrame:
    """Per record: the parsed local timestamp, its date and whether it parsed."""
    ts = parse_local_timestamp(F.col("created_at"))
    return records.select(
        "source_file",
        "source_pos",
        "created_at",
        ts.alias("created_ts"),
        business_date(ts).alias("date"),
        ts.isNotNull().alias("parsed"),
    )
