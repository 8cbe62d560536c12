"""Incremental and streaming maintenance end equal to a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import incremental
from ledgerline.plans.cleaning import clean_orders
from ledgerline.plans.incremental import (
    base_batch,
    compact_winners,
    logged_winners,
    merge_pending,
    orders_clean_from_state,
)
from ledgerline.streaming import start_orders_clean_stream
from tests.conftest import multiset
from tests.fixture import fixture_inputs


def test_file_by_file_merge_with_restart_equals_full_rebuild(spark, tmp_path):
    i = fixture_inputs(spark)
    state = str(tmp_path / "state")
    want = multiset(tuple(r) for r in clean_orders(i.order_records, i.shoppers).collect())
    second_file_first = i.order_records.where(F.col("source_file").endswith("02_000.json"))
    merge_pending(spark, second_file_first, state, files_per_batch=1)
    merge_pending(spark, i.order_records, state, files_per_batch=1)  # restart with every file landed
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want
    assert merge_pending(spark, i.order_records, state, files_per_batch=1) == 0  # nothing left to merge
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want


def test_a_merge_reads_nothing_but_its_own_files(spark, tmp_path, monkeypatch):
    i = fixture_inputs(spark)
    state = str(tmp_path / "state")
    want = multiset(tuple(r) for r in clean_orders(i.order_records, i.shoppers).collect())
    with monkeypatch.context() as m:
        m.setattr(incremental, "logged_winners", None)  # reading the stored winners fails
        merge_pending(spark, i.order_records.where(F.col("source_file").endswith("02_000.json")), state, files_per_batch=1)
        merge_pending(spark, i.order_records, state, files_per_batch=1)
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want


def test_stream_with_restart_equals_full_rebuild(spark, tmp_path):
    i = fixture_inputs(spark)
    landing, state, ckpt = (str(tmp_path / n) for n in ("landing", "state", "ckpt"))
    want = multiset(tuple(r) for r in clean_orders(i.order_records, i.shoppers).collect())
    i.order_records.where(F.col("source_file").endswith("02_000.json")).write.parquet(landing, mode="append")
    start_orders_clean_stream(spark, landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    i.order_records.where(F.col("source_file").endswith("01_000.json")).repartition(2).write.parquet(landing, mode="append")
    start_orders_clean_stream(spark, landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want


def test_compaction_keeps_the_table_and_prunes_old_batches(spark, tmp_path):
    i = fixture_inputs(spark)
    state = str(tmp_path / "state")
    want = multiset(tuple(r) for r in clean_orders(i.order_records, i.shoppers).collect())
    merge_pending(spark, i.order_records.where(F.col("source_file").endswith("02_000.json")), state, files_per_batch=1)
    merge_pending(spark, i.order_records, state, files_per_batch=1)
    base = compact_winners(spark, state)
    assert base_batch(spark, state) == base == 1
    assert {r["batch"] for r in logged_winners(spark, state).select("batch").distinct().collect()} == {-1, base}
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want
    assert compact_winners(spark, state) == base  # nothing new to compact
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want


def test_stream_restarted_after_compaction_equals_full_rebuild(spark, tmp_path):
    i = fixture_inputs(spark)
    landing, state, ckpt = (str(tmp_path / n) for n in ("landing", "state", "ckpt"))
    want = multiset(tuple(r) for r in clean_orders(i.order_records, i.shoppers).collect())
    late = F.col("source_file").endswith("02_000.json")
    half = F.col("source_pos") < 4
    for wave in (~late & half, late, ~late & ~half):
        i.order_records.where(wave).coalesce(1).write.parquet(landing, mode="append")
        start_orders_clean_stream(spark, landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
        compact_winners(spark, state)
    assert base_batch(spark, state) == 2
    assert multiset(tuple(r) for r in orders_clean_from_state(spark, state, i.shoppers).collect()) == want
