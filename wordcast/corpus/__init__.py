"""Ingest and profile a corpus before building a model from it."""
