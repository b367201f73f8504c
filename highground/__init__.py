"""Evacuation planning for sea-level rise on Apache Spark."""

__version__ = "0.1.0"
