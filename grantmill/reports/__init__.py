"""Dashboard reports on grants, owners, technologies, inventors and text."""
