"""Preparation of text and embedding corpora for model training.

Every module holds one operator on DataFrames.  ``jobs`` applies the operators
to the tables of a data folder.
"""
