"""Tiffin: lakehouse analytics for restaurant orders and reviews on Apache Spark."""

__version__ = "0.1.0"
