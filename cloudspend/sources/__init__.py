"""Readers for the landed raw feeds and their first structural parsing."""
