"""Structured Streaming jobs: continuous ingest, track state, windowed stream summaries."""
