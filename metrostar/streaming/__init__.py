"""Structured Streaming jobs over matrix rows arriving as files."""

__all__ = [
]
