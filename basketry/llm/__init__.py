"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Operators that add columns preserve the input columns, overwriting any
with the same name. Operators that return a new table ignore input columns they do not reference.
"""
