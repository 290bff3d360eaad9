"""Materialized views maintained by Structured Streaming and persisted across restarts."""
