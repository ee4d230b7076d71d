"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Text operators read the columns ``doc_id`` and ``text``, and
vector operators read ``vec_id`` and ``embedding``. Each operator's docstring describes how it handles edge cases.
"""
