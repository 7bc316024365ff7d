"""Readers and writers: raw tables, CSV scans, sinks, upserts and file catalogues."""
