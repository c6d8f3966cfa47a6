"""Reusable DataFrame operators; each takes column names so it works on any table."""
