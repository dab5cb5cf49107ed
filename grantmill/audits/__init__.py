"""Data quality reports on source deliveries, documents and target tables."""
