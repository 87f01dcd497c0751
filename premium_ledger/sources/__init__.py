"""Readers and writers for tables and uploaded files."""
