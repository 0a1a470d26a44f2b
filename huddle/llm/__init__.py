"""Preparation of training data for language models: filtering, deduplication, search, tokenising, packing."""
