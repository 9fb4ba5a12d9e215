"""Structured Streaming forms of the reconciliation jobs."""
