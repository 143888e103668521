"""Operators that prepare a text corpus for training language models.

Operators take DataFrames and return DataFrames or Columns, and `jobs` applies them to stored
tables. Nothing else in the library depends on this package.
"""
