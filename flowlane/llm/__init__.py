"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
