"""Foreshock: early warning of SLA violations across a server fleet, built on Spark."""

__version__ = "0.1.0"
