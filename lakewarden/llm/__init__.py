"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters, and a ``*_job(spark, root)`` function that applies it to a whole
input table.  Nothing outside this package imports it.
"""
