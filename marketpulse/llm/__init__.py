"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and a thin job
``job(spark, root) -> DataFrame`` that applies it to a whole table.  No other
part of the library imports this package.
"""
