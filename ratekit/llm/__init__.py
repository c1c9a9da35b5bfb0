"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names; `jobs` applies each of them
to the `documents` table of a folder.
"""
