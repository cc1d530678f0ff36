"""Ingest raw exports and CSV uploads into the typed staging table."""
