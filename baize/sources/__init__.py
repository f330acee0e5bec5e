"""Declared schemas, readers, writers and the snapshot store."""
