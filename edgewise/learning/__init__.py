"""Models that learn from the structure of a graph."""
