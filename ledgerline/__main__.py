"""``python -m ledgerline FOLDER``: publish the daily summary of a delivery folder."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from ledgerline.plans.delivery import run_delivery


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    parser.add_argument("folder", help="holds customers.csv, refunds.csv and orders_*.json")
    parser.add_argument("--output", help="where to publish; by default an area of its own in the warehouse")
    given = parser.parse_args(arguments)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("ledgerline").getOrCreate()
    manifest = run_delivery(spark, given.folder, given.output)
    manifest.groupBy("status").sum("records", "bad_elements").orderBy("status").show()
    manifest.where("status = 'rejected' or bad_elements > 0").orderBy("file_name").show(100, truncate=False)


if __name__ == "__main__":
    main()
