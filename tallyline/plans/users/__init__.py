"""Queries on the users feed."""
