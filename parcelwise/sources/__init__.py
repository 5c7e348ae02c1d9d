"""Declared-schema readers and ingest jobs for the back-office tables."""
