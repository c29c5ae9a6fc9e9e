"""Preparation of language-model training data: cleaning, deduplication, tokens and archives."""
