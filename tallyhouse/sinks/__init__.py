"""Batch writers for the lake folders and CSV export."""
