"""Preparing text corpora for language-model training: filtering, deduplication, mixing, scoring and token files."""
