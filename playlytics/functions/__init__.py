"""Shared column expressions for names, keys, timestamps and vectors."""
