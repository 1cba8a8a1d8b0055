"""Structured Streaming jobs: ingestion, routing, delivery windows and registry commands."""
