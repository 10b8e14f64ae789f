"""Readers and writers: declared tables, raw files, databases, the catalog and job output."""
