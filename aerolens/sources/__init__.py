"""Typed readers and writers: lookups, flight snapshots, raw zone, archived lines."""
