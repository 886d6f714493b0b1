"""Ingest API responses into the three base tables: land, parse, clean and load."""
