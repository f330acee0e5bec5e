"""Structured Streaming drivers: extract ingest, change-log application and warehouse sync."""
