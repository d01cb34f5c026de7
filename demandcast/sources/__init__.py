"""Readers with declared schemas, versioned tables with atomic replace, and raw-sales ingest."""
