"""Structured Streaming jobs over the request and score logs."""
