"""Tillbook builds a validated sales warehouse and reports from raw invoice lines using Spark."""

__version__ = "0.1.0"
