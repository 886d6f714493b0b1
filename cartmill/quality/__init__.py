"""Read-only data quality checks for the source, the raw collections and the base tables."""
