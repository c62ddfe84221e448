"""Preparation of text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame; ``queries``
applies them to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark``,
``labels`` and ``conversations`` of one folder.
"""
