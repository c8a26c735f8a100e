"""Structured Streaming forms of the joins, and the named, resumable jobs."""
