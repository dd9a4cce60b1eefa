"""Structured Streaming jobs: incremental page ingest and running quota use."""
