"""Structured Streaming jobs: the journal consumed incrementally."""
