"""Atalaya: batch and streaming analytics for theft reports and street-sensor events on Spark."""

__version__ = "0.1.0"
