"""Ingestion of delivered files and raw lines, with a quarantine for invalid records."""
