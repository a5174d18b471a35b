"""Streaming queries over corpus additions and typing requests, with exactly-once semantics.

Each stream stores its checkpoint and results in one directory and resumes from it on restart.
Redelivered rows are deduplicated by ID no matter how late they arrive, so there is no watermark
and the state store holds one key per ID.
"""
