"""Readers: message topics (batch and stream), tables, queries, files."""
