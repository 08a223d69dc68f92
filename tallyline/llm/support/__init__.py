"""Shared utilities for the document operators."""
