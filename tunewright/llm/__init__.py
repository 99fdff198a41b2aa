"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is
treated as empty, invalid UTF-8 is replaced with U+FFFD, and texts are never truncated. Nothing else
in the library depends on this package.
"""
