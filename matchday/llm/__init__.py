"""Preparing text corpora for language-model training: fingerprints, duplicates, quality, mixing, packing."""
