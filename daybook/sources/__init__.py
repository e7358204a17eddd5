"""Raw feeds: declared schemas, readers, ingest and data-quality checks."""
