"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames.
``queries`` applies the operators to the corpus tables of a folder
(``documents``, ``pages``, ``embeddings``, ``conversations``) with
production parameters.
"""
