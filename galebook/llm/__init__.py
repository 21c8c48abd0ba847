"""Operators that turn a raw text corpus into training data for language models.

Per-document operators are column functions: they read no other columns, process duplicate rows like
any other, and produce empty output for empty input. The rest take a DataFrame and read only the
columns they specify. Nothing else in the library depends on this package.
"""
