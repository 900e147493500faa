"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and what else it carries) and the runnable job of ``(spark, folder)`` that
applies it to ``<folder>/documents.parquet``.
"""
