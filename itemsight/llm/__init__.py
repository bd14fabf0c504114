"""Operators that prepare text corpora and embedding tables for model training.

Every operator takes DataFrames and parameters and returns a DataFrame; the
functions that take ``(spark, folder)`` apply one operator to a whole table.
"""
