"""Queries on the two copies of the application table."""
