"""Per-day publishing: file layout, reruns, withdrawal of emptied days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from ledgerline.sources.sinks import publish_daily_csv
from tests.fixture import write_fixture


@pytest.fixture()
def tables(spark, tmp_path):
    return write_fixture(spark, str(tmp_path / "fixture_tables"))


def visible(folder):
    """Published files, without the local file system's hidden checksum files."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def test_fields_with_separators_quotes_or_line_breaks_are_quoted(spark, tmp_path):
    import datetime as _dt
    from decimal import Decimal

    from ledgerline.sources.schemas import SUMMARY

    # made-up town and channel names that need quoting
    rows = [
        (_dt.date(2025, 3, 1), "Saint;Denis", 'we"b', 1, 1, 2, Decimal("1.50"), Decimal("0.00"), Decimal("1.50")),
        (_dt.date(2025, 3, 1), "Nord\nSud", " app", 1, 1, 1, Decimal("-2.00"), Decimal("-1.00"), Decimal("-3.00")),
        (_dt.date(2025, 3, 1), "", "web", 2, 2, 3, Decimal("12345678.90"), Decimal("0.00"), Decimal("12345678.90")),
    ]
    out = str(tmp_path / "files")
    publish_daily_csv(spark, spark.createDataFrame(rows, SUMMARY), out)
    with open(f"{out}/daily_summary_20250301.csv", encoding="utf-8", newline="") as f:
        text = f.read()
    assert text.split("\n", 1)[1] == (
        "2025-03-01;;web;2;2;3;12345678.90;0.00;12345678.90\n"
        '2025-03-01;"Nord\nSud"; app;1;1;1;-2.00;-1.00;-3.00\n'
        '2025-03-01;"Saint;Denis";"we""b";1;1;2;1.50;0.00;1.50\n'
    )
