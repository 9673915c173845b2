"""Structured Streaming jobs: continuous ingest, daily intake counts, running prediction metrics."""
