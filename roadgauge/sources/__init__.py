"""I/O for input tables, the CSV exchange format, persisted tables and scratch storage."""
