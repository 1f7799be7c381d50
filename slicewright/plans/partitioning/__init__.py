"""Splitting bulk CSV files, JSON arrays and tables into bounded, ordered partitions."""
