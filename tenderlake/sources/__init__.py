"""Data sources and sinks: tables, files, databases and remote services."""
