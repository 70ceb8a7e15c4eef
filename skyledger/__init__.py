"""Skyledger: file ingestion, flight analytics, cost reports and alerts on PySpark."""

__version__ = "0.1.0"
