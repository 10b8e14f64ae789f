"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames and reads only its documented columns, so additional
columns may have any name. Nothing else in the library depends on this package.
"""
