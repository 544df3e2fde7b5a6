"""Structured Streaming versions of the ingest, gold build and running summaries."""
