"""Spark analytics for an appointment-based retail chain."""

__version__ = "0.1.0"
