"""Spark-native lifecycle analytics for planning the replacement of network equipment fleets."""

__version__ = "0.1.0"
