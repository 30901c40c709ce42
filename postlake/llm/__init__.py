"""Preparing text corpora for language-model training: filters, scores, searches and encodings.

Every module holds one operation on DataFrames; :mod:`postlake.llm.queries` applies them to the
tables of a corpus folder. Nothing outside this package imports it.
"""
