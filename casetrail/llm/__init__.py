"""Preparing text for language-model training: filtering, deduplication, formatting and packing."""
