"""Operators that prepare text corpora for language-model training.

They depend on the library's shared helpers, and nothing else in the library imports them. All
take DataFrames and input column names. Other columns may have any name, but an output column
overwrites an existing column of the same name.
"""
