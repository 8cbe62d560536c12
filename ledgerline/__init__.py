"""ledgerline: daily retail sales consolidation on Apache Spark.

The library reads a customer file, nested daily order records and a refund file,
applies repeatable cleaning and deduplication rules, and publishes a daily summary
of orders, distinct customers, items, gross revenue, refunds and net revenue per
business day, city and sales channel.  Around that flagship job it offers the
constraint checks, audit reports, reconciliation tools, per-day publishing,
incremental and streaming maintenance that a data team needs to run it daily.

Layout:

* ``ledgerline.functions`` - Column expressions (money, timestamps, baskets).
* ``ledgerline.sources``   - declared schemas, readers, writers and input checks.
* ``ledgerline.operators`` - DataFrame -> DataFrame building blocks.
* ``ledgerline.plans``     - composed jobs over a folder of input tables.
* ``ledgerline.streaming`` - Structured Streaming maintenance of the outputs.
"""

__version__ = "0.1.0"
