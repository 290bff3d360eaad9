"""Readers, writers and generators for graph and text data."""
