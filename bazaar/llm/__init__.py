"""Operators that prepare text corpora for training language models.

Each module takes and returns DataFrames; :mod:`bazaar.llm.jobs` applies them to
the ``documents``, ``labels`` and ``embeddings`` tables of a folder.
"""
