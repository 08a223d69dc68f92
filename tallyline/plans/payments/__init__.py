"""Queries on the payments feed."""
