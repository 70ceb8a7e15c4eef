"""Threshold checks on monitored values, with check history and notification messages."""
