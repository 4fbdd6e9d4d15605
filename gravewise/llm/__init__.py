"""Preparing text corpora for language-model training.

Every module holds one operator with a general DataFrame interface and the
query that applies it to a whole table of the given folder.
"""
