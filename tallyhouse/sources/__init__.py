"""Readers: the order topic, order CSV files, Bronze lines and the catalog."""
