"""Readers and writers: input tables, raw CSV exports and published tables."""
