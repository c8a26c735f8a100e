"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (an integer ``doc_id`` and a
``text``) and a ready-made report over ``documents.parquet`` in a data folder.
"""
