"""Readers for tables, text files and message streams, and the report sink."""
