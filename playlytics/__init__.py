"""Spark jobs for music listening analytics."""

__version__ = "0.1.0"
