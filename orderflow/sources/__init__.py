"""Data sources and sinks: landing folders, catalog tables and scratch storage."""
