"""DataFrame-to-DataFrame transforms: ingest typing, layers, Gold, reports."""
