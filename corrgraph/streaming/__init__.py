"""Structured Streaming jobs over the edge arrival stream."""
