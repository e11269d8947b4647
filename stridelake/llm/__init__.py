"""Preparation of text and embedding corpora: deduplication, filters, scoring, mixing, tokens."""
