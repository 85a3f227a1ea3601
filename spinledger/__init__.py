"""Ingest new music releases from a web API and build tables, reports and models with Spark."""

__version__ = "0.1.0"
