"""Schemas, raw-table readers, landed-file readers and lake/serving writers."""
