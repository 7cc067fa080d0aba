"""Structured Streaming jobs: bronze ingest and the silver upsert with its marts."""
