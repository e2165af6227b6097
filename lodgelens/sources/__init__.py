"""Readers and writers: typed table scans, JSON payloads, reports and bundles."""
