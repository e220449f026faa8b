"""Reusable DataFrame -> DataFrame operators (dedup, merges, as-of join, features)."""
