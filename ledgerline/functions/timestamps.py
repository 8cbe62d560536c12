"""Timestamps and business dates.

Order and refund timestamps are local-time text.  Only one layout is accepted:
``yyyy-MM-dd``, one blank or ``T``, ``HH:mm:ss``, and an optional fraction of one
to six digits.  Anything else, including surrounding blanks or other layouts such
as ``dd/MM/yyyy HH:mm``, is treated as unparsed and becomes null, so that bad
text is reported instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted timestamp text layout, anchored at both ends of the text.
LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Date written into order file names: orders_yyyy-MM-dd_NNN.json.
FILE_DATE_PATTERN = r"orders_([0-9]{4}-[0-9]{2}-[0-9]{2})"

# Published per-day file names: daily_summary_yyyyMMdd.csv.
SUMMARY_FILE_PREFIX = "daily_summary_"
SUMMARY_FILE_SUFFIX = ".csv"


def parse_local_timestamp(text: Column) -> Column:
    """Local timestamp text as ``timestamp_ntz``; null when it is not a real
    date and time in the accepted layout."""
    return F.when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def business_date(ts: Column) -> Column:
    """Calendar date of a local timestamp."""
    return ts.cast("date")


def day_key(date: Column) -> Column:
    """``yyyyMMdd`` text of a date, used in file names."""
    return F.date_format(date, "yyyyMMdd")


def summary_file_name(date: Column) -> Column:
    """File name of the published summary of one date."""
    return F.concat(F.lit(SUMMARY_FILE_PREFIX), day_key(date), F.lit(SUMMARY_FILE_SUFFIX))


def file_date(source_file: Column) -> Column:
    """The date written in an order file name, null when there is none."""
    text = F.regexp_extract(source_file, FILE_DATE_PATTERN, 1)
    return F.when(text != "", text.try_cast("date"))
