"""Preparing text and embedding corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and the query that
applies it to the ``documents`` or ``embeddings`` table of a folder.
"""
