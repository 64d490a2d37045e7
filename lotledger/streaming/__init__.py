"""Structured Streaming jobs over capture tables that keep arriving."""
