"""Structured Streaming jobs on the live purchase and request feeds."""
