"""Structured Streaming jobs over the order and trip change feeds."""
