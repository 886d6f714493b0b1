"""Data sources: tables, raw records, JSON responses and CSV records."""
