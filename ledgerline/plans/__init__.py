"""Jobs over a folder of input tables (``shoppers``, ``order_records``,
``refund_lines``), each a function of ``(spark, tables_dir)``.

Modules ending in ``_sql`` state the expected result of the jobs beside them
as DuckDB SQL over the same tables; the tests compare the two row for row.
"""
