"""Micro-batch consumers of the log topic and the log-file stream."""
