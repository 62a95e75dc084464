"""Structured Streaming versions of the staging, quality and report jobs."""
