"""Preparing text collections for language-model training: filters, near-duplicate search, mixing, packing, token files."""
