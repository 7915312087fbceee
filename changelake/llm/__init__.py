"""Operators for preparing training text: duplicates, language, tokens, sharding, mixing and vector search."""
