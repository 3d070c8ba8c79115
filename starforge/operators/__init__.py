"""Reusable DataFrame operators: deduplication, validity history, surrogate keys, lookup joins and checks."""
