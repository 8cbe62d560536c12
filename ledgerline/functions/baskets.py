"""Basket (items array) rules, evaluated inside each order record.

A basket line is valid when it is a non-null element whose unit price, taken at
six places half-up, is above zero; zero prices are rejected too and the quantity
is never checked.  Totals are folded over the array in one pass with Spark's
higher-order ``aggregate``, so baskets are never exploded and re-grouped (which
would shuffle every line).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL_TYPE, price6

_MEASURES_TYPE = f"struct<valid_items:int,rejected_items:int,items_sold:bigint,total_amount:{TOTAL_TYPE.simpleString()}>"


def is_valid_item(item: Column) -> Column:
    """True for a line with a price above zero; null or false otherwise."""
    return price6(item["unit_price"]) > 0


def has_valid_item(items: Column) -> Column:
    """True when the basket holds a valid line; stops at the first one.

    Cheap enough to be used as a filter: Catalyst may copy a filter's
    expression below the projection that computes the full basket fold, so
    filters should test this predicate and never the fold's own output.
    """
    return F.coalesce(F.exists(items, lambda x: F.coalesce(is_valid_item(x), F.lit(False))), F.lit(False))


def valid_items(items: Column) -> Column:
    """The valid lines of a basket (null when the basket is null)."""
    return F.filter(items, lambda x: F.coalesce(is_valid_item(x), F.lit(False)))


def basket_value(items: Column) -> Column:
    """Exact sum of qty times price over all lines, valid or not; null factors count as 0."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    amount = lambda x: F.coalesce(x["qty"] * price6(x["unit_price"]), F.lit(0))
    return F.coalesce(F.aggregate(items, zero, lambda acc, x: (acc + amount(x)).cast(TOTAL_TYPE)), zero)


def basket_measures(items: Column) -> Column:
    """One struct per basket: ``valid_items``, ``rejected_items``, ``items_sold``
    (sum of qty over valid lines, null as 0) and ``total_amount`` (exact sum of
    qty times price over valid lines).  Empty and null baskets give zeros."""
    zero = F.struct(
        F.lit(0).alias("valid_items"),
        F.lit(0).alias("rejected_items"),
        F.lit(0).cast("bigint").alias("items_sold"),
        F.lit(0).cast(TOTAL_TYPE).alias("total_amount"),
    ).cast(_MEASURES_TYPE)

    def step(acc: Column, x: Column) -> Column:
        valid = F.coalesce(is_valid_item(x), F.lit(False))
        qty = F.coalesce(x["qty"], F.lit(0))
        return F.when(
            valid,
            F.struct(
                (acc["valid_items"] + 1).alias("valid_items"),
                acc["rejected_items"].alias("rejected_items"),
                (acc["items_sold"] + qty.cast("bigint")).alias("items_sold"),
                (acc["total_amount"] + qty * price6(x["unit_price"])).cast(TOTAL_TYPE).alias("total_amount"),
            ),
        ).otherwise(
            F.struct(
                acc["valid_items"].alias("valid_items"),
                (acc["rejected_items"] + 1).alias("rejected_items"),
                acc["items_sold"].alias("items_sold"),
                acc["total_amount"].alias("total_amount"),
            )
        ).cast(_MEASURES_TYPE)

    return F.coalesce(F.aggregate(items, zero, step), zero)
