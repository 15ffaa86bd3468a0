"""Operators that prepare text, pages, vectors and conversations for language-model training.

Each module holds one operator with a general interface, and a thin job ``(spark, root)`` that
applies it to a whole table under ``root``. Nothing outside this package imports it.
"""
