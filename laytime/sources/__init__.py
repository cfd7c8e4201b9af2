"""Readers and writers for tables, documents and raw text records."""
