"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`feedline.llm.queries`
applies them to a folder of corpus tables.
"""
