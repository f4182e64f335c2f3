"""Reusable DataFrame operators: keyed dedup, partition merges, graphs."""
