"""Signalbox: track, explain and predict train delays with Spark batch and streaming jobs."""

__version__ = "0.1.0"
