"""Preparation of training text: language, duplicates, leaks, tokens, packing and archives."""
