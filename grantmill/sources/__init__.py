"""Readers and writers for input tables, raw API responses, the landing zone, the warehouse and JDBC."""
