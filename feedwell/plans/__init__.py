"""Batch jobs: publishing, routing, curation, search, incremental loads and maintenance."""
