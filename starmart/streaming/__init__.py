"""Structured Streaming jobs over order and stock files arriving in a landing folder."""
