"""Batch jobs that extract, land, load, merge, validate and publish a window of data."""
