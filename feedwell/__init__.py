"""Ingest, validate, search and analyse a web shop's data feeds on Spark."""

__version__ = "0.1.0"
