"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames.  Nothing
outside this sub-package imports it.
"""
