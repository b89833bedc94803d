"""Readers and writers: CSV extracts, topics, the document store, JSON exports."""
