"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators that add columns overwrite
any with the same name and preserve the rest. Nothing else in the library depends on this package.
"""
