"""Readers for tables and for directories of delimited exports."""
