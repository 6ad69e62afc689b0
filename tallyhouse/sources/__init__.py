"""Readers and writers for extracts, CSV, delivered order files, stored tables and scratch space."""
