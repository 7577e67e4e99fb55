"""Structured Streaming versions of ingest, current view and run monitoring."""
