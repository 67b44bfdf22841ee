"""Approximate analyses in bounded memory, using sketches and samples."""
