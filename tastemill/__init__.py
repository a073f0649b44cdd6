"""Collaborative filtering on Spark: rating statistics, neighbors, predictions and recommendations."""

__version__ = "0.1.0"
