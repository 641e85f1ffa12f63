"""Preparation of text for language-model training: filters, de-duplication, tokens and packing."""
