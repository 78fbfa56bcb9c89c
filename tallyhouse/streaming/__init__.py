"""Structured Streaming queries for the Bronze, Silver and Gold layers."""
