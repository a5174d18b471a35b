"""Build, evaluate and serve next-word prediction tables from n-gram corpora with Spark."""

__version__ = "0.1.0"
