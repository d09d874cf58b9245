"""Readers and writers: change logs, corpus folders, stop lists, centroid text, indexes."""
