"""Structured Streaming maintenance of ``orders_clean`` and the daily summary."""

from ledgerline.streaming.maintain import (
    start_daily_city_sales_stream,
    start_orders_clean_stream,
    stream_checkpoint_root,
)

__all__ = ["start_daily_city_sales_stream", "start_orders_clean_stream", "stream_checkpoint_root"]
