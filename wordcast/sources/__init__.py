"""Readers and writers for corpora, intermediate stage files, model files and input tables."""
