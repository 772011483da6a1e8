"""Shift attendance analytics on Apache Spark: raw records to star schema, checks and reports."""

__version__ = "0.1.0"
