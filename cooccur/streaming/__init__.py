"""Structured Streaming jobs over the read log."""
