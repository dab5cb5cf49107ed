"""Sketch-based approximations for queries where an exact result is not worth the shuffle cost."""
