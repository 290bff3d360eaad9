"""Exceptions raised for invalid input."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


class MalformedLineError(ValueError):
    """An adjacency list line does not match the format ``head:n1,n2``."""


class NegativeCycleError(ValueError):
    """A negative-weight cycle is reachable from a source, so shortest paths are undefined."""
