"""Structured Streaming jobs over the movement, invoice and work-order feeds."""
