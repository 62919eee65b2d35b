"""Readers and writers for raw, normalized and split tables."""
