"""Structured Streaming jobs over the departure and arrival feeds."""
