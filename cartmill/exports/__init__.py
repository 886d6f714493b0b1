"""Exports of warehouse tables to sorted CSV, the web service's JSON format, or a SQL database."""
