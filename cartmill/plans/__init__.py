"""End-to-end pipelines: the daily refresh and its branches, defined as resumable stages."""
