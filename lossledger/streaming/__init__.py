"""Structured Streaming jobs that process snapshot rows as they arrive.

A file can arrive weeks late and must still be processed, so no watermark can safely evict state.
These jobs therefore keep their state in store tables rather than in Spark's state store, and commit
it atomically with the micro-batch ID. A committed batch that is replayed after a restart is skipped.
"""
