"""Compact sketches for approximate corpus queries with known error bounds."""
