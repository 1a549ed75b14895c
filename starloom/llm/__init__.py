"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. See
:mod:`starloom.llm.corpus` for how they handle nulls, duplicate rows and extra columns.
"""
