"""Readers and writers: input tables, JSON exports, CSV deliveries and published tables."""
