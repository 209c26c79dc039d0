"""Preparing text corpora for language-model training, as Spark jobs over documents.

Each module holds one operator with its own interface; ``jobs`` applies them with production
settings to the tables of a folder.
"""
