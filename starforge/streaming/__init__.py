"""Structured Streaming loads fed by arriving extract files."""
