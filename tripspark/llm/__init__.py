"""Preparing text and vector collections for training language models.

Each module holds one operator on DataFrames; ``queries`` applies every operator to a whole stored
table. Nothing outside this package imports it.
"""
