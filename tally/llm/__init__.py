"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and a job of
``(spark, tables_dir)`` that applies it to the tables ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality).
"""
