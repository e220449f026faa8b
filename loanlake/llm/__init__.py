"""Operators for preparing language-model training text: deduplication, filtering, mixing, packing.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables.  Nothing else in the library imports this package.
"""
