"""Readers, writers and declared record schemas."""
