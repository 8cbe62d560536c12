"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` or ``conversations`` table
and the job that runs it on a folder of tables.  Nothing else in the library
imports this package.
"""
