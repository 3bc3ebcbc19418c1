"""Preparing text corpora for language-model training: filters, deduplication, search, mixing and packing.

Every operator takes DataFrames and returns a DataFrame.  ``queries`` applies
them to the tables of a folder.
"""
