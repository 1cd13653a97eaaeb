"""Structured Streaming catch-up loads over arriving files."""
