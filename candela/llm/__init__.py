"""Corpus preparation for language-model training: de-duplication, quality
selection, mixing, packing, chat formatting, vector search and page extraction.

Each module holds one operator and the query function that applies it to a
folder of stored tables.  ``corpus_pipeline.py`` at the top of the repository
chains five of them.
"""
