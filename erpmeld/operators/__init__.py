"""Reusable DataFrame operators: survivors, duplicate groups, profiles, drift."""
