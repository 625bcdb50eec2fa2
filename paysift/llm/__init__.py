"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents; ``jobs`` runs them
over a data folder.  Nothing outside this package depends on it.
"""
