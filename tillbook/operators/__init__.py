"""Reusable DataFrame transformations that do not reference table names or read source files."""
