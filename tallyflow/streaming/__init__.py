"""Structured Streaming jobs that keep the stored results current as rows arrive."""
