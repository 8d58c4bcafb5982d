"""Preparing text corpora for language-model training.

Operators take and return DataFrames; ``queries`` applies them to a folder
of tables.  Nothing else in the library depends on this subpackage.
"""
