"""Sinks: versioned snapshots, workbook export and append-only tables."""
