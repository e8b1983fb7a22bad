"""Readers and writers for play files, catalog exports, serving tables and topics."""
