"""Reusable DataFrame operators: deduplication with a deterministic
survivor, surrogate keys, insert-only merges, and graph components."""
