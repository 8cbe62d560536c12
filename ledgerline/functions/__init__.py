"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they run inside the JVM and stay
within whole-stage code generation wherever Spark supports it.
"""

from ledgerline.functions.baskets import basket_measures, basket_value, has_valid_item, is_valid_item, valid_items
from ledgerline.functions.money import (
    AMOUNT_TYPE,
    LINE_AMOUNT_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    TOTAL_TYPE,
    amount2,
    is_close,
    price6,
    round_money,
)
from ledgerline.functions.timestamps import (
    business_date,
    day_key,
    file_date,
    parse_local_timestamp,
    summary_file_name,
)

__all__ = [
    "AMOUNT_TYPE",
    "LINE_AMOUNT_TYPE",
    "MONEY_TYPE",
    "PRICE_TYPE",
    "TOTAL_TYPE",
    "amount2",
    "basket_measures",
    "basket_value",
    "business_date",
    "day_key",
    "file_date",
    "has_valid_item",
    "is_close",
    "is_valid_item",
    "parse_local_timestamp",
    "price6",
    "round_money",
    "summary_file_name",
    "valid_items",
]
