"""Sinks: raw batches, view snapshots and catalog tables."""
