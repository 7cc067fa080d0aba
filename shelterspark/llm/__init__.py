"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface and, at its end, a
job taking ``(spark, tables)`` that applies it to the whole of its table.
Nothing outside this package imports it.
"""
