"""Preparing text corpora for language-model training: cleaning, duplicate
removal, personal data, token counts, mixing, sharding and packing.

Each module holds one operator with a general interface (DataFrames, column
names, parameters) and a ``run_*(spark, root)`` job that applies it to the
tables under ``root``.  Nothing else in the library imports this package.
"""
