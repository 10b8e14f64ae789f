"""Ingest sales from CSV, JSON and pipe-delimited files and a database into a common schema."""
