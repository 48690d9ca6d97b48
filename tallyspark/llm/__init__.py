"""Preparing text corpora for language-model training: cleaning, near-duplicate search, scoring and packing."""
