"""Checks for data that reports silently omit: malformed lines, missing hours, noise, duplicates."""
