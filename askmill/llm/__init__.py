"""Operators that preprocess text for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns are ignored or
passed through unchanged, regardless of name. Nothing else in the library depends on this package.
"""
