"""Structured Streaming jobs: landing-folder ingestion and current daily usage."""
