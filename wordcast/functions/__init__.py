"""Column expressions for words, strict numeric parsing, UTC times, spelling and smoothing."""
