"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) plus the job that applies it to the ``documents``
table of a data folder.
"""
