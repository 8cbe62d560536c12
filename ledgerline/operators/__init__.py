"""DataFrame -> DataFrame building blocks of the consolidation.

* ``orders``    - record-level rules: status, basket lines, totals, timestamps.
* ``customers`` - active rows, the repeatable city lookup, enrichment.
* ``dedup``     - repeatable first copy per order id.
* ``refunds``   - staging, attribution to clean orders, daily sums.
* ``summary``   - the daily summary, its sales side and the uncleaned draft.
* ``checks``    - table constraints and loss reports as violating rows.
* ``audit``     - stage counts, per-file health, duplicates, late rows.
* ``reconcile`` - key-by-key comparison of two summaries.
* ``quality``   - text-variant and refund-reason reports.
"""
