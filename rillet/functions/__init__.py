"""Column functions: text, strict parsing and the ingest clock."""
