"""Preparation of text corpora for language-model training, on Spark.

Every operator takes a table of documents with the columns ``doc_id`` and ``text`` (others are
carried or ignored) and leaves its heavy work to Spark tasks. ``queries`` holds the ready-made
jobs over a folder of tables, with their production parameters.
"""
