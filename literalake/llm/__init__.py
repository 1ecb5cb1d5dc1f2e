"""Preparation of text corpora for training language models: cleaning, deduplication, privacy, tokens and packing."""
