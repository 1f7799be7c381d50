"""Bulk processing of business records: staff lists and Japanese contacts."""
