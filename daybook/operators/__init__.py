"""Reusable DataFrame operators: change detection, lookups, history, sessions, horizons."""
