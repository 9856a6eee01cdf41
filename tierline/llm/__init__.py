"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it.  Every operator takes and returns
DataFrames; ``jobs`` applies them to whole tables of documents.
"""
