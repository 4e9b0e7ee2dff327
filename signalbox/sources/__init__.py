"""Readers and writers: tables, CSV files, topics and the search index."""
