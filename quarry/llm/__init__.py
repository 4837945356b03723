"""Preparing text for language-model training: de-duplication, filtering, extraction and mixing.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a data
folder.  Nothing outside this package imports it.
"""
