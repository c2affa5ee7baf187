"""Structured Streaming jobs that process incoming postings."""
