"""Graph analytics for inventors, organisations and locations."""
