"""Structured Streaming outputs: each product as its own append-only query with its own checkpoint."""
