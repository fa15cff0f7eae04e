"""Reusable DataFrame operators: keyed merges, quality tests, global
ranking and versioned table publishing."""
