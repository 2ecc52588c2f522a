"""Structured Streaming versions of the invoice and review jobs."""
