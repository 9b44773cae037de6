"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, embeddings or web
pages, and a function of ``(spark, tables_dir)`` that applies it to the whole
table. Nothing else in the library depends on this subpackage.
"""
