"""Reusable DataFrame operators, independent of storage paths. ``laytime.plans`` composes them into jobs."""
