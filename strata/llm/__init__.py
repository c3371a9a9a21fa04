"""Training-data operators: deduplication, filtering, tokenising and packing of text corpora.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents`` and ``pages``.  Nothing else in the library
imports this package.
"""
