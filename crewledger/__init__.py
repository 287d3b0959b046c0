"""Warehouse jobs for a crowd-work platform, written for Apache Spark."""

__version__ = "0.1.0"
