"""Structured Streaming jobs for continuously arriving uploads."""
