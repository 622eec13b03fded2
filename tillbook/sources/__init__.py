"""Readers for source tables and writers for results."""
