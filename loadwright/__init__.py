"""Incremental loading of subscription analytics tables with PySpark."""

__version__ = "0.1.0"
