"""Structured Streaming forms of ingestion, silver, gold and replication."""
