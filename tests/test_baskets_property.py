"""The basket fold against a brute-force computation in exact Python decimals."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions import basket_measures

# Prices include half-cent and sub-micro traps, zeros, negatives and nulls.
PRICES = [1.005, 0.125, 0.0004, 0.0000004, 0.0000005, 2.675, 0.0, -1.0, -0.004, 19.99, 3.3, 1.1, None]
QTYS = [1, 2, 6, 0, -1, 500, None]


def brute_force(items):
    valid = rejected = sold = 0
    total = Decimal("0")
    for item in items or []:
        price = None
        if item is not None and item["unit_price"] is not None:
            price = Decimal(repr(item["unit_price"])).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        if price is not None and price > 0:
            valid += 1
            qty = item["qty"] or 0
            sold += qty
            total += qty * price
        else:
            rejected += 1
    return valid, rejected, sold, total.quantize(Decimal("0.000001"))


def test_fold_equals_brute_force(spark):
    rng = random.Random(7)
    baskets = []
    for _ in range(300):
        n = rng.choice([0, 1, 2, 3, 8, 40])
        items = [
            None if rng.random() < 0.05 else {"sku": f"S{k}", "qty": rng.choice(QTYS), "unit_price": rng.choice(PRICES)}
            for k in range(n)
        ]
        baskets.append(None if rng.random() < 0.03 else items)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id int, items array<struct<sku:string,qty:int,unit_price:double>>")
    got = {r["id"]: tuple(r["m"]) for r in df.select("id", basket_measures(F.col("items")).alias("m")).collect()}
    for i, b in enumerate(baskets):
        assert got[i] == brute_force(b), (i, b)
