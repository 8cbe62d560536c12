"""Expected-result SQL (DuckDB) of the jobs in :mod:`ledgerline.plans.daily`."""

from ledgerline.plans.common_sql import (
    FIRST_SEEN_CTES,
    MERGE_LINES_CTES,
    ORDERS_CLEAN_CTES,
    SUMMARY_COLS,
    summary_ctes,
)

ORDERS_CLEAN_SQL = f"WITH {ORDERS_CLEAN_CTES}\nSELECT * FROM orders_clean"

ORDERS_CLEAN_FIRST_SEEN_SQL = f"WITH {ORDERS_CLEAN_CTES}{FIRST_SEEN_CTES}\nSELECT * FROM orders_clean_first_seen"

ORDERS_CLEAN_MERGE_LINES_SQL = f"WITH {ORDERS_CLEAN_CTES}{MERGE_LINES_CTES}\nSELECT * FROM orders_clean_merge_lines"

DAILY_CITY_SALES_SQL = f"WITH {ORDERS_CLEAN_CTES}{summary_ctes()}\nSELECT {SUMMARY_COLS} FROM summary ORDER BY date, city, channel"

DAILY_CITY_SALES_FIRST_SEEN_SQL = (
    f"WITH {ORDERS_CLEAN_CTES}{FIRST_SEEN_CTES}{summary_ctes('orders_clean_first_seen')}\n"
    f"SELECT {SUMMARY_COLS} FROM summary"
)

DAILY_CITY_SALES_MERGE_LINES_SQL = (
    f"WITH {ORDERS_CLEAN_CTES}{MERGE_LINES_CTES}{summary_ctes('orders_clean_merge_lines')}\n"
    f"SELECT {SUMMARY_COLS} FROM summary"
)

DAILY_CITY_SALES_KEEP_NULL_KEYS_SQL = (
    f"WITH {ORDERS_CLEAN_CTES}{summary_ctes(keep_null_keys=True)}\nSELECT {SUMMARY_COLS} FROM summary"
)

DAILY_CITY_SALES_HALF_EVEN_SQL = (
    f"WITH {ORDERS_CLEAN_CTES}{summary_ctes(round_fn='round_even')}\nSELECT {SUMMARY_COLS} FROM summary"
)
