"""Sinks: keyed upsert tables, file exports and user writers."""
