"""Exceptions for expected job failures."""


class DataQualityError(Exception):
    """Raised when data violates a quality rule, before any downstream output is overwritten."""
