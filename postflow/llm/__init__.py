"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`postflow.llm.jobs` applies
them to whole tables of a folder. Nothing else in the library imports this
subpackage.
"""
