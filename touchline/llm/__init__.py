"""Operators that prepare a text corpus for training a language model.

Each module implements one operator that takes and returns DataFrames, and `queries` applies them to
the tables in a data directory. Nothing else in the library depends on this package.
"""
