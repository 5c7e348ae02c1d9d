"""Operators for preparing language-model training data: counting, sharding, deduplicating, filtering, mixing."""
