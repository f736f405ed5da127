"""Reusable DataFrame operators: data tests, keyed merges, latest row per key."""
