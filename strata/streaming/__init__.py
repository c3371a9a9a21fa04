"""Aggregates kept current over a folder of arriving files."""
