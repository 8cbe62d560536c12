"""A small hand-built set of inputs exercising every cleaning rule.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerline.sources.schemas import ORDER_RECORDS, REFUND_LINES, SHOPPERS
from ledgerline.sources.tables import RetailInputs

F1 = "orders_2025-03-01_000.json"
F2 = "orders_2025-03-02_000.json"
NOON1 = "2025-03-01 12:00:00"
NOON2 = "2025-03-02 12:00:00"
LANDED1 = dt.datetime(2025, 3, 2, 1, 0)
LANDED2 = dt.datetime(2025, 3, 3, 1, 0)


def items(*lines):
    return [{"sku": f"S{i}", "qty": q, "unit_price": p} for i, (q, p) in enumerate(lines)]


SHOPPER_ROWS = [
    ("C1", "Ana", "Bel", "a@example.test", "Paris", True),
    ("C2", "Bo", "Cid", "b@example.test", "Paris", True),
    ("C2", "Bo", "Cid", "b@example.test", "Rennes", True),  # second active row: smallest city wins
    ("C3", "Cy", "Dor", "c@example.test", "Lyon", False),  # inactive
    ("C4", "Di", "Eck", "d@example.test", None, True),  # null city
    ("C5", "Ed", "Fay", "e@example.test", "Nice", True),
    ("C6", "Fa", "Gil", "f@example.test", "Alès", False),
    ("C6", "Fa", "Gil", "f@example.test", "Brest", True),
]

ORDER_ROWS = [
    ("O1", "C1", "web", NOON1, "paid", items((2, 10.0), (1, 5.5)), F1, 0, LANDED1),  # normal order
    ("O2", "C1", "web", NOON1, "paid", items((1, 4.0), (3, -1.0), (1, 0.0)), F1, 1, LANDED1),  # bad prices
    ("O3", "C2", "app", NOON1, "pending", items((1, 7.0)), F1, 2, LANDED1),  # unpaid first copy
    ("O4", "C3", "web", NOON1, "paid", items((1, 9.0)), F1, 3, LANDED1),  # inactive customer
    ("O5", "C2", "web", NOON1, "paid", items((1, -2.0)), F1, 4, LANDED1),  # no valid item
    ("O1", "C1", "web", NOON1, "paid", items((2, 10.0), (1, 5.5)), F1, 5, LANDED1),  # exact duplicate
    ("O6", "C4", "web", NOON1, "paid", items((1, 3.0)), F1, 6, LANDED1),  # null city
    ("O7", "C9", "web", NOON1, "paid", items((1, 8.0)), F1, 7, LANDED1),  # unknown customer
    ("O8", "C2", "web", NOON1, "paid", [], F1, 8, LANDED1),  # empty basket
    ("O3", "C2", "app", NOON2, "paid", items((1, 7.0)), F2, 0, LANDED2),  # paid second copy
    ("O9", "C5", "app", NOON2, "paid", items((3, 1.1)), F2, 1, LANDED2),  # inexact in binary
]

REFUND_ROWS = [
    ("R1", "O1", -5.0, "goodwill", "2025-03-01 18:00:00"),
    ("R2", "O1", -1.5, "goodwill", "2025-03-01 19:00:00"),  # second refund of one order
    ("R3", "O2", -2.0, "goodwill", "2025-03-02 10:00:00"),  # no sale in its group that day
    ("R4", "O4", -1.0, "goodwill", "2025-03-01 18:00:00"),  # order excluded
    ("R5", "O404", -4.0, "goodwill", "2025-03-01 18:00:00"),  # unknown order
    ("R6", "O9", -5.0, "goodwill", "2025-03-02 18:00:00"),  # negative net revenue
    ("R7", "O6", -1.0, "goodwill", "2025-03-01 18:00:00"),  # null city: never matched
]

EXPECTED_SUMMARY = [
    ("2025-03-01", "Paris", "web", 2, 1, 4, "29.5", "-6.5", "23"),
    ("2025-03-02", "Nice", "app", 1, 1, 3, "3.3", "-5", "-1.7"),
    ("2025-03-02", "Paris", "app", 1, 1, 1, "7", "0", "7"),
]


def fixture_inputs(spark: SparkSession) -> RetailInputs:
    return RetailInputs(
        spark.createDataFrame(SHOPPER_ROWS, SHOPPERS),
        spark.createDataFrame(ORDER_ROWS, ORDER_RECORDS),
        spark.createDataFrame(REFUND_ROWS, REFUND_LINES),
    )


def write_fixture(spark: SparkSession, folder: str) -> str:
    """The fixture as a folder of Parquet input tables."""
    i = fixture_inputs(spark)
    for name in ("shoppers", "order_records", "refund_lines"):
        getattr(i, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
