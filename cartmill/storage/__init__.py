"""Output storage: scratch space, flat files, warehouse tables and SQL databases."""
