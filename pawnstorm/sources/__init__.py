"""Readers and writers for game dumps, reports and exported tables."""
