"""Column expressions: money rounding, timestamp parsing, basket folds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import amount2, basket_measures, file_date, is_close, parse_local_timestamp, price6, round_money


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_prices_round_half_up_from_shortest_text(spark):
    assert one(spark, price6, 0.0004, "double") == Decimal("0.000400")
    assert one(spark, price6, 0.0000004, "double") == Decimal("0.000000")
    assert one(spark, price6, 1.0000005, "double") == Decimal("1.000001")
    assert one(spark, price6, None, "double") is None


def test_refund_amounts_round_half_up_to_cents(spark):
    assert one(spark, amount2, -1.005, "double") == Decimal("-1.01")
    assert one(spark, amount2, -0.004, "double") == Decimal("0.00")
    assert one(spark, amount2, 2.675, "double") == Decimal("2.68")


def test_rounding_modes(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("0.135"),), (Decimal("-0.125"),)], "x decimal(38,6)")
    up = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    even = [r[0] for r in df.select(round_money(F.col("x"), "half_even")).collect()]
    assert up == [Decimal("0.13"), Decimal("0.14"), Decimal("-0.13")]
    assert even == [Decimal("0.12"), Decimal("0.14"), Decimal("-0.12")]


def test_timestamp_layouts(spark):
    good = ["2025-03-01 02:14:26", "2025-03-01T02:14:26", "2025-03-01 02:14:26.123456", "2025-03-01 02:14:26.1"]
    bad = [
        "07/03/2025 18:52",
        "",
        " 2025-03-01 02:14:26",
        "2025-03-01 02:14:26 ",
        "2025-03-01 02:14:26.1234567",
        "2025-02-30 01:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 2:14:26",
        None,
    ]
    for text in good:
        assert one(spark, parse_local_timestamp, text, "string") is not None, text
    for text in bad:
        assert one(spark, parse_local_timestamp, text, "string") is None, text


def test_basket_measures(spark):
    rows = [
        ([{"sku": "a", "qty": 2, "unit_price": 1.5}, None, {"sku": "b", "qty": None, "unit_price": 3.0},
          {"sku": "c", "qty": 4, "unit_price": 0.0}, {"sku": "d", "qty": 1, "unit_price": None}],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "items array<struct<sku:string,qty:int,unit_price:double>>")
    got = [tuple(r[0]) for r in df.select(basket_measures(F.col("items"))).collect()]
    assert got[0] == (2, 3, 2, Decimal("3.000000"))
    assert got[1] == got[2] == (0, 0, 0, Decimal("0.000000"))


def test_is_close_is_asymmetric(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("110"))], "a decimal(18,2), b decimal(18,2)")
    r = df.select(is_close(F.col("a"), F.col("b"), rtol=0.1, atol=0).alias("ab"),
                  is_close(F.col("b"), F.col("a"), rtol=0.1, atol=0).alias("ba")).first()
    assert r["ab"] is True and r["ba"] is True
    r = df.select(is_close(F.col("a"), F.col("b"), rtol=0.095, atol=0).alias("ab"),
                  is_close(F.col("b"), F.col("a"), rtol=0.095, atol=0).alias("ba")).first()
    assert r["ab"] is True and r["ba"] is False


def test_file_date(spark):
    assert str(one(spark, file_date, "orders_2025-03-04_001.json", "string")) == "2025-03-04"
    assert one(spark, file_date, "other.json", "string") is None
