"""Trained models and similarity search over patents."""
