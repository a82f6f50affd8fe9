"""Structured Streaming jobs: continuous ingest and live-stream results."""
