"""Graph analytics on Spark DataFrames."""

from edgewise.errors import MalformedLineError, NegativeCycleError, SchemaError
from edgewise.graph import Graph

__all__ = ["Graph", "MalformedLineError", "NegativeCycleError", "SchemaError"]
