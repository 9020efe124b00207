"""Preparation of text collections for language-model training: filters, deduplication, tokens."""
