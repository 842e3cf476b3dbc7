"""Structured Streaming versions of the jobs that process continuously arriving data."""
