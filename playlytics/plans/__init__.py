"""Batch jobs. Each reads its sources, applies operators, writes the result and reports on it."""
