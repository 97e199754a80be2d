"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, returns one
row per input row, treats null text as empty, and passes other columns through. An input column
with the same name as an output column is overwritten.
"""
