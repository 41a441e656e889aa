"""Reusable DataFrame operators: dense surrogate keys, joins and lookups, quality rules and declared-constraint checks."""
