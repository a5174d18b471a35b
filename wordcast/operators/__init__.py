"""Reusable DataFrame transformations, from parsing raw lines to scoring the model."""
