"""Event-stream ingest: line validation, typed quarantine, monitors and the streaming job."""
