"""Readers for tables, CSV files and directory trees, and writers for job outputs."""
