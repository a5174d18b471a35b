"""Evaluate a model on held-out text, the typing log, later decades and its own output."""
