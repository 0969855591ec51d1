"""Structured Streaming jobs: response ingest, daily upsert and streamed town requests."""
