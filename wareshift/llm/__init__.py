"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface and a job
``(spark, folder)`` that applies it to a whole table.  Nothing outside this
subpackage imports it.
"""
