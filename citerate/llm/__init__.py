"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator reads whole texts and
accepts nulls, duplicate rows and empty tables; its docstring describes how they are handled.
Operators that add columns overwrite input columns of the same name and preserve all others.
A task's memory is bounded by a constant plus a multiple of its longest text.

Nothing else in the library imports this subpackage.
"""
