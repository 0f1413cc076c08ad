"""Spark jobs that validate dealers' order emails and load them into a sales warehouse."""

__version__ = "0.1.0"
