"""Structured Streaming versions of the incremental listing metrics."""
