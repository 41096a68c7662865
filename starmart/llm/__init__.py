"""Preparation of training data for language models: cleaning, deduplication, mixing, packing, search and scoring."""
