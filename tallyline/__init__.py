"""Layered ingestion, table reconciliation and gated loading on Apache Spark."""

__version__ = "0.1.0"
