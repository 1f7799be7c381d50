"""Readers for fleet tables and plain files."""
