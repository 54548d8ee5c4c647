"""Structured Streaming forms of the import, split and CSV jobs."""
