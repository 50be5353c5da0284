"""Readers: tables, CSV files and message topics."""
