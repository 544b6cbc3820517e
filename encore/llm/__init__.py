"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the
``documents`` table; ``textblocks``, ``suffixes`` and ``passages`` hold what
several operators share.
"""
