"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames; ``jobs`` holds the queries that run them over a
folder of tables. Nothing outside this package imports it.
"""
