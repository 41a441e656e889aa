"""Runnable jobs: each takes a session and the folder holding the source tables, and returns a DataFrame (written tables are read back)."""
