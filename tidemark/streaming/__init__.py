"""Structured Streaming jobs: incremental archive ingestion, deduplicating
event landing, running weekly counts and a production/UAT match monitor."""
