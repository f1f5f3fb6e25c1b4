"""Operators that turn a raw document table into language-model training data.

Every module holds one operator: a function over DataFrames with its own
general interface.  ``jobs`` binds the operators to tables on disk.
"""
