"""Analyses of requested content and site navigation."""
