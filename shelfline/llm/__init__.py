"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies them
to stored tables.  Functions that run in Python workers import this package
there, so a cluster needs it on the workers' path (``--py-files``).
"""
