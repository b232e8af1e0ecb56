"""Data sources and sinks: tables, data lake zones, landing files and the message topic."""
