"""Structured Streaming versions of the daily jobs.

Each stream reads landed files incrementally and keeps its results in tables
that a micro-batch updates by key, so a replayed batch rewrites the same rows
and a restarted query continues from its checkpoint.
"""
