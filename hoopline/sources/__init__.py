"""Readers and parsers for landing zone feeds, and the output tables and files that jobs write."""
