"""Incremental updates that apply new records to stored tables without a full refresh."""
