"""Structured Streaming jobs: raw ingest, upserts, metric refresh and alerts."""
