"""Structured Streaming jobs over message topics, and their sinks."""
