"""Spark jobs that migrate, report on, maintain and audit the data of a film rental chain."""

__version__ = "0.1.0"
