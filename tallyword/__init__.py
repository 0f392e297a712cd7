"""Predict the vote score of forum comments from their text using Spark."""

__version__ = "0.1.0"
