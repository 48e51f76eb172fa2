"""Spark jobs that harvest a movie catalogue, publish it to a warehouse and build its actor graph."""

__version__ = "0.1.0"
