"""Preparing text for language-model training: filters, duplicate removal, mixing, tokens and packing.

Each module holds one operator on DataFrames and, at its end, a function of
``(spark, root)`` that applies it to the corpus tables in ``root``.
"""
