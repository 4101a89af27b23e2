"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents: cleaning,
deduplication, decontamination, fingerprints and tokenisation. Nothing else in
the library depends on this subpackage.
"""
