"""Ingest readings, feed messages and models into validated tables for downstream jobs."""
