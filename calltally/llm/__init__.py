"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Document operators read the ``doc_id`` and ``text`` columns.
Each ``doc_id`` identifies one text: rows with the same id are treated as the same document.
"""
