"""Preparing text corpora for language-model training on Spark.

Each module holds one operation over a table of documents (or embeddings)
and a job function taking (spark, folder holding the tables).
"""
