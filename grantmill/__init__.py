"""Grantmill normalizes nested patent documents into clean tables and analyses them with Spark."""

__version__ = "0.1.0"
