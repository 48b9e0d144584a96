"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies them
to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` of a folder.
Intermediate tables are written below ``spark.checkpoint.dir``, so a lost executor costs only the
tasks it was running.
"""
