"""Readers and writers: corpus folders, stop lists, queries, stored stages, change feeds."""
