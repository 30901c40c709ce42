"""Structured Streaming: continuous bronze ingest and continuously updated aggregates."""
