"""Log files and log entries: parsing, retention, search and analysis."""
