"""Starsift: product ratings from captured shop pages and reviews, on Apache Spark."""

__version__ = "0.1.0"
