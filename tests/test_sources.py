"""Readers of raw delivery files and the input checks."""

from __future__ import annotations

import os

import pytest
from ledgerline.sources.tables import MissingInputError, check_inputs, input_presence
from tests.fixture import write_fixture


def test_input_checks(spark, tmp_path):
    tables = write_fixture(spark, str(tmp_path / "t"))
    check_inputs(spark, tables)
    got = {r["input"]: (r["rows"], r["present"]) for r in input_presence(spark, tables).collect()}
    assert got == {"shoppers": (8, True), "order_records": (11, True), "refund_lines": (7, True)}
    spark.read.parquet(f"{tables}/refund_lines.parquet").where("false").write.parquet(f"{tmp_path}/e/refund_lines.parquet")
    for name in ("shoppers", "order_records"):
        os.symlink(f"{tables}/{name}.parquet", f"{tmp_path}/e/{name}.parquet")
    with pytest.raises(MissingInputError, match="refund_lines"):
        check_inputs(spark, f"{tmp_path}/e")
    with pytest.raises(MissingInputError, match="shoppers"):
        check_inputs(spark, f"{tmp_path}/missing")


def test_clean_orders_may_be_empty_and_need_no_refund_file(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from ledgerline.plans import daily

    given = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{given}/order_records.parquet").write.parquet(f"{tmp_path}/order_records.parquet")
    shoppers = spark.read.parquet(f"{given}/shoppers.parquet").withColumn("is_active", F.lit(False))
    shoppers.write.parquet(f"{tmp_path}/shoppers.parquet")
    assert daily.orders_clean(spark, str(tmp_path)).count() == 0
