"""Structured Streaming jobs: continuous ingest, live positions and monitors."""
