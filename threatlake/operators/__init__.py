"""Reusable DataFrame operators: periods, dedup, as-of lookups, diffs, merges, ranking."""
