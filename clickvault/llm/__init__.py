"""Operators that turn a raw document table into language-model training data.

Each module holds one operator over DataFrames: byte-pair encoding, removal of
personal data, exact and near deduplication, repeated-line removal, quality
selection, source mixing, vector search, token counting, language identification,
spelling variants, whitening of embeddings and document fingerprints.  ``queries`` applies them to the tables of a folder and
``corpus_pipeline`` (top of the repository) chains five of them.

Nothing else in the library depends on this subpackage.
"""
