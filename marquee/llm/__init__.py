"""Preparation of text corpora for language-model training.

Every module holds one operator on Spark DataFrames: token-count rollups, a quality
classifier, fuzzy line and exact document de-duplication, chat formatting, surrogates
for personal data, a similarity join, source mixing, subword encoding and embedding
near-duplicates.  Nothing outside this package imports it.
"""
