"""Stored tables and their maintenance jobs. Every job is safe to interrupt and rerun."""
