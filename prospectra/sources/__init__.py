"""Readers and writers for input tables, JSON and CSV text, and stored outputs."""
