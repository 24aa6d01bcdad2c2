"""Column-level functions: payload decoding, JSON fields, times, tags, text."""
