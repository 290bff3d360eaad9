"""Utilities for scalable graph query plans: checkpointing, skew joins and iteration."""
