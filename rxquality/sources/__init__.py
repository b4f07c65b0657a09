"""Declared schemas, table readers and writers, ingestion and synthetic data."""
