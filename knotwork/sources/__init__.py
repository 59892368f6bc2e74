"""Readers and writers for edge-list files, score files and stored tables."""
