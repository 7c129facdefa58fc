"""Preparing text corpora for language-model training: duplicates, quality, secrets, tokens."""
