"""Structured Streaming forms of the curation jobs."""
