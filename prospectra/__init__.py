"""Prospectra turns captured admission-guide pages into a validated, profiled catalogue with PySpark."""

__version__ = "0.1.0"
