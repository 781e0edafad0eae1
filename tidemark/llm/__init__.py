"""Preparing text corpora for model training: filters, deduplication, tokens and shards.

Each module holds one operator over any DataFrame of documents, and a job of
``(spark, folder)`` that applies it to a stored table.
"""
