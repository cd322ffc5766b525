"""Structured Streaming jobs that process incoming releases and revisions."""
