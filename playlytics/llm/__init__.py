"""Operators that prepare LLM training data: filtering, deduplication, formatting and tokenization.

Unless stated otherwise, they take ``documents`` with an integer ``doc_id`` and a ``text`` column. Nothing
else in the library depends on this package.
"""
