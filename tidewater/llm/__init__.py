"""Operators that prepare text corpora for training language models.

Each module holds one operator of DataFrame in, DataFrame out; ``jobs`` binds
them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
