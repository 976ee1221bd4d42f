"""Table readers, landing-zone ingestion and file sinks."""
